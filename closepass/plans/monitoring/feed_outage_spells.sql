WITH numbered AS (
    SELECT feed_id, run_id, response_id, fetched_at, good,
           lead(fetched_at) OVER requests AS next_fetched_at,
           row_number() OVER requests AS request_no,
           row_number() OVER (PARTITION BY feed_id, good ORDER BY fetched_at, response_id) AS failure_no
    FROM responses
    WINDOW requests AS (PARTITION BY feed_id ORDER BY fetched_at, response_id)
)
SELECT feed_id, arg_min(response_id, request_no) AS first_response_id, min(fetched_at) AS failed_from,
       count(*) AS failures, count(DISTINCT run_id) AS runs_hit,
       last(next_fetched_at ORDER BY request_no) AS recovered_at,
       date_diff('microsecond', failed_from, recovered_at) / 1e6 AS outage_seconds
FROM numbered
WHERE NOT good
GROUP BY feed_id, request_no - failure_no
