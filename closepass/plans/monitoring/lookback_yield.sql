WITH compared AS (
    SELECT *, lag(content) OVER (
        PARTITION BY feed_id, name, date ORDER BY fetched_at, response_id, list_position
    ) AS previous
    FROM (
        SELECT *, (estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
                   close_approach_date, relative_velocity, miss_distance) AS content
        FROM keyed_listings
    )
)
SELECT (end_date - date::DATE)::INTEGER AS days_back, count(*) AS listings,
       count(*) FILTER (previous IS NULL) AS "new",
       count(previous) FILTER (content IS DISTINCT FROM previous) AS revised,
       count(*) FILTER (content IS NOT DISTINCT FROM previous) / count(*) AS repeat_share
FROM compared
GROUP BY days_back
