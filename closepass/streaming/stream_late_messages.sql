SELECT partition_id, msg_offset, sent_at,
       max(sent_at) OVER (
           PARTITION BY partition_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS high_water,
       date_diff('microsecond', sent_at, high_water) / 1e6 AS late_seconds
FROM (SELECT DISTINCT partition_id, msg_offset, sent_at FROM topic_messages)
QUALIFY late_seconds > 3600
