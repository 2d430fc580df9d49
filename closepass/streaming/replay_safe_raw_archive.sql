SELECT DISTINCT partition_id, msg_offset, sent_at::DATE AS sent_day, octet_length(value) AS value_bytes,
       text AS value_text
FROM deliveries
