WITH last_attempts AS (
    SELECT run_id, http_status, doc, error_text, count(*) OVER (PARTITION BY run_id) AS tries,
           (SELECT count(*) FROM listings l WHERE l.response_id = r.response_id) AS objects
    FROM responses r
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT run_id, coalesce(tries, 0) AS attempts,
       CASE
           WHEN tries IS NULL AND started_at IS NULL THEN 'not_started'
           WHEN tries IS NULL AND NOT api_key_set THEN 'no_key'
           WHEN tries IS NULL THEN 'no_response'
           WHEN http_status IS NULL THEN 'network_error'
           WHEN http_status >= 400 THEN 'http_error'
           WHEN doc IS NULL THEN 'unreadable'
           WHEN objects = 0 THEN 'empty'
           ELSE 'ok'
       END AS outcome,
       coalesce(objects, 0) AS listings,
       regexp_replace(error_text, 'api_key=[^&\s\v]*', 'api_key=***', 'g') AS error_text
FROM feed_runs LEFT JOIN last_attempts USING (run_id)
