SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(minutes_back) AS window_start,
       count(*) AS deliveries, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (doc IS NULL) AS unreadable
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM deliveries)
GROUP BY window_start
