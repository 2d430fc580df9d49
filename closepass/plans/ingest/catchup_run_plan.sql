WITH feeds AS (
    SELECT feed_id, min(execution_ts)::DATE AS first_day, max(max(execution_ts)::DATE) OVER () AS horizon
    FROM feed_runs
    GROUP BY feed_id
),
expected AS (
    SELECT feed_id, horizon, unnest(generate_series(first_day, horizon, INTERVAL 1 DAY))::DATE AS run_date
    FROM feeds
)
SELECT feed_id, run_date, run_date - 7 AS start_date, run_date = horizon AS due_without_catchup
FROM expected e
WHERE NOT EXISTS (
    FROM feed_runs r
    WHERE r.feed_id = e.feed_id AND r.execution_ts::DATE = e.run_date AND r.started_at IS NOT NULL
)
