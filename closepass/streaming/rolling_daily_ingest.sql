WITH newest AS (
    SELECT date, name, is_potentially_hazardous, close_approach_date, response_id, fetched_at,
           count(*) OVER (PARTITION BY name, date) AS times_listed,
           coalesce(
               TRY_CAST(COLUMNS('^(estimated_.*|relative_velocity|miss_distance)$') AS FLOAT),
               (COLUMNS('^(estimated_.*|relative_velocity|miss_distance)$') * 'inf'::DOUBLE)::FLOAT
           ) AS '\1'
    FROM keyed_listings
    QUALIFY row_number() OVER (
        PARTITION BY name, date ORDER BY fetched_at DESC, response_id DESC, list_position DESC
    ) = 1
)
SELECT date, name, estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
       close_approach_date, relative_velocity, miss_distance, response_id, fetched_at, times_listed
FROM newest
