SELECT date, count(*) AS objects, count(*) FILTER (flag) AS hazardous, min(distance) AS closest_km
FROM (
    SELECT * FROM keyed_records
    QUALIFY row_number() OVER (
        PARTITION BY name, date ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC
    ) = 1
)
GROUP BY date
