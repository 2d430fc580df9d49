WITH marked AS (
    SELECT partition_id, msg_offset,
           msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) > 1 AS after_hole,
           json_type(doc, '$.id') = 'VARCHAR' AND row_number() OVER (
               PARTITION BY json_extract(doc, '$.id')::VARCHAR ORDER BY sent_at, partition_id, msg_offset
           ) > 1 AS is_resent
    FROM messages
)
SELECT partition_id,
       (SELECT count(*) FROM topic_messages t WHERE t.partition_id = m.partition_id) AS deliveries,
       count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (after_hole) AS holes,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (is_resent) AS resent
FROM marked m
GROUP BY partition_id
