WITH target AS (
    SELECT name, date, written_at AS as_of,
           struct_pack(estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
                       close_approach_date, relative_velocity, miss_distance) AS content
    FROM newest_rows
),
source AS (
    SELECT name, date, sent_at AS as_of,
           struct_pack(estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
                       close_approach_date, relative_velocity, miss_distance) AS content
    FROM keyed_records
    QUALIFY row_number() OVER (
        PARTITION BY name, date ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC
    ) = 1
),
merged AS (
    SELECT date, name, s, t,
           CASE
               WHEN t.as_of IS NULL THEN 'inserted'
               WHEN s.as_of > t.as_of AND s.content IS DISTINCT FROM t.content THEN 'updated'
               ELSE 'kept'
           END AS action
    FROM target t FULL JOIN source s USING (name, date)
)
SELECT date, name, unnest(if(action = 'kept', t.content, s.content)),
       if(action = 'kept', t.as_of, s.as_of) AS as_of, action
FROM merged
