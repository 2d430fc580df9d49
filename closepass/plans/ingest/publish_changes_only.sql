WITH compared AS (
    SELECT *, row_number() OVER arrival AS arrival_no, lag(content) OVER arrival AS previous_content
    FROM (
        SELECT *, (estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
                   close_approach_date, relative_velocity, miss_distance) AS content
        FROM keyed_listings
    )
    WINDOW arrival AS (PARTITION BY feed_id, name, date ORDER BY fetched_at, response_id, list_position)
)
SELECT feed_id, date, name, estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
       close_approach_date, relative_velocity, miss_distance,
       row_number() OVER (PARTITION BY feed_id, name, date ORDER BY arrival_no)::INTEGER AS revision,
       if(arrival_no = 1, 'new', 'revised') AS change_type, response_id
FROM compared
WHERE content IS DISTINCT FROM previous_content
