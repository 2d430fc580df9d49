SELECT run_id, feed_id,
       (execution_ts::DATE - 7)::VARCHAR AS start_date,
       execution_ts::DATE::VARCHAR AS end_date,
       'start_date=' || start_date || '&end_date=' || end_date AS request_query
FROM feed_runs
