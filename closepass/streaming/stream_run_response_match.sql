SELECT r.run_id, count(a.response_id) AS answers, count(a.response_id) = 0 AS timed_out,
       first(a.response_id ORDER BY a.fetched_at, a.response_id) AS response_id,
       date_diff('microsecond', r.started_at, min(a.fetched_at)) / 1e6 AS wait_seconds
FROM feed_runs r
LEFT JOIN feed_responses a
    ON a.run_id = r.run_id AND a.http_status < 400
    AND a.fetched_at BETWEEN r.started_at AND r.started_at + INTERVAL 10 MINUTE
WHERE r.started_at IS NOT NULL
GROUP BY r.run_id, r.started_at
