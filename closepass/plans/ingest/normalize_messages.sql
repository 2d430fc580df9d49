SELECT partition_id, msg_offset,
       CASE
           WHEN doc IS NULL THEN 'unreadable'
           WHEN coalesce(flat.date, flat.name, flat.approach_date, flat.flag::VARCHAR,
                         coalesce(flat.low, flat.high, flat.speed, flat.distance)::VARCHAR) IS NOT NULL
               THEN 'flat'
           WHEN coalesce(labelled.date, labelled.name, labelled.approach_date, labelled.flag::VARCHAR,
                         coalesce(labelled.low, labelled.high, labelled.speed, labelled.distance)::VARCHAR)
               IS NOT NULL THEN 'labelled'
           ELSE 'unknown'
       END AS shape,
       if(json_type(doc, '$.id') = 'VARCHAR', doc ->> 'id', NULL) AS message_id,
       if(json_type(doc, '$.ID') = 'VARCHAR', doc ->> 'ID', NULL) AS source_id,
       date, name, estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
       close_approach_date, relative_velocity, miss_distance
FROM messages
