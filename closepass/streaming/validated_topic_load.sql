SELECT partition_id, msg_offset, date, name, estimated_diameter_min, estimated_diameter_max,
       is_potentially_hazardous, close_approach_date, relative_velocity, miss_distance,
       CASE
           WHEN doc IS NULL THEN 'unreadable'
           WHEN list_count(dates) < 2 OR list_count(measures) < 4 OR is_potentially_hazardous IS NULL
               OR coalesce(replace(name, ' ', ''), '') = '' THEN 'missing_field'
           WHEN len([d FOR d IN dates IF length(d) = 10 AND TRY_CAST(d AS DATE)::VARCHAR = d]) < 2 THEN 'bad_date'
           WHEN len([m FOR m IN measures IF isfinite(m) AND m > 0]) < 4
               OR estimated_diameter_min > estimated_diameter_max THEN 'bad_measure'
       END AS reject_reason
FROM (
    SELECT *, [date, close_approach_date] AS dates,
           [estimated_diameter_min, estimated_diameter_max, relative_velocity, miss_distance] AS measures
    FROM records
)
