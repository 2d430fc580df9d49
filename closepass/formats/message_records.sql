-- Shared definitions: the deliveries with their JSON object, and the record of each message.
deliveries AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END::JSON AS doc
    FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
),
message_shapes AS (
    SELECT *,
           {
               date: doc ->> 'date',
               name: doc ->> 'name',
               low: TRY_CAST((doc -> 'estimated_diameter_min')::VARCHAR AS DOUBLE),
               high: TRY_CAST((doc -> 'estimated_diameter_max')::VARCHAR AS DOUBLE),
               flag: CASE (doc -> 'is_potentially_hazardous')::VARCHAR
                   WHEN 'true' THEN true WHEN 'false' THEN false END,
               approach_date: doc ->> 'close_approach_date',
               speed: TRY_CAST((doc -> 'relative_velocity')::VARCHAR AS DOUBLE),
               distance: TRY_CAST((doc -> 'miss_distance')::VARCHAR AS DOUBLE)
           } AS flat,
           {
               date: doc ->> 'Date',
               name: doc ->> 'Name',
               low: TRY_CAST((doc -> '$."Estimated Diameter (km)".min')::VARCHAR AS DOUBLE),
               high: TRY_CAST((doc -> '$."Estimated Diameter (km)".max')::VARCHAR AS DOUBLE),
               flag: CASE (doc -> '$."Is Potentially Hazardous"')::VARCHAR
                   WHEN 'true' THEN true WHEN 'false' THEN false END,
               approach_date: doc ->> '$."Close Approach Date"',
               speed: TRY_CAST(regexp_extract(
                   json_extract(doc, '$."Relative Velocity (km/s)"'), '^"(-?\d+(\.\d+)?([eE][-+]?\d+)?)"$', 1
               ) AS DOUBLE),
               distance: TRY_CAST(regexp_extract(
                   json_extract(doc, '$."Miss Distance (km)"'), '^"(-?\d+(\.\d+)?([eE][-+]?\d+)?)"$', 1
               ) AS DOUBLE)
           } AS labelled
    FROM deliveries
),
messages AS MATERIALIZED (
    SELECT DISTINCT ON (partition_id, msg_offset) *,
           coalesce(flat.date, labelled.date) AS date,
           coalesce(flat.name, labelled.name) AS name,
           coalesce(flat.low, labelled.low) AS estimated_diameter_min,
           coalesce(flat.high, labelled.high) AS estimated_diameter_max,
           coalesce(flat.flag, labelled.flag) AS is_potentially_hazardous,
           coalesce(flat.approach_date, labelled.approach_date) AS close_approach_date,
           coalesce(flat.speed, labelled.speed) AS relative_velocity,
           coalesce(flat.distance, labelled.distance) AS miss_distance
    FROM message_shapes
),
-- The same with 32-bit measures, in which a number that is too large becomes an infinity.
records AS (
    SELECT partition_id, msg_offset, sent_at, doc, date, name, is_potentially_hazardous, close_approach_date,
           coalesce(
               TRY_CAST(COLUMNS('^(estimated_.*|relative_velocity|miss_distance)$') AS FLOAT),
               (COLUMNS('^(estimated_.*|relative_velocity|miss_distance)$') * 'inf'::DOUBLE)::FLOAT
           ) AS '\1'
    FROM messages
),
keyed_records AS (
    SELECT *, TRY_CAST(date AS DATE) AS day, is_potentially_hazardous AS flag,
           if(isfinite(estimated_diameter_max) AND estimated_diameter_max > 0,
              estimated_diameter_max::DOUBLE, NULL) AS size,
           if(isfinite(relative_velocity) AND relative_velocity > 0, relative_velocity::DOUBLE, NULL) AS speed,
           if(isfinite(miss_distance) AND miss_distance > 0, miss_distance::DOUBLE, NULL) AS distance
    FROM records
    WHERE name IS NOT NULL AND length(date) = 10 AND TRY_CAST(date AS DATE)::VARCHAR = date
)
