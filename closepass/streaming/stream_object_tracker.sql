SELECT name, count(*) AS messages, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       max(date) AS latest_date,
       last(flag ORDER BY date, sent_at, partition_id, msg_offset) AS latest_hazardous,
       min(distance) AS closest_km
FROM keyed_records
GROUP BY name
