WITH reloaded AS (
    SELECT date, name, is_potentially_hazardous, close_approach_date,
           coalesce(
               TRY_CAST(COLUMNS('^(estimated_.*|relative_velocity|miss_distance)$') AS FLOAT),
               (COLUMNS('^(estimated_.*|relative_velocity|miss_distance)$') * 'inf'::DOUBLE)::FLOAT
           ) AS '\1'
    FROM keyed_listings
    WHERE date BETWEEN '2024-02-01' AND '2024-02-29'
    QUALIFY row_number() OVER (
        PARTITION BY name, date ORDER BY fetched_at DESC, response_id DESC, list_position DESC
    ) = 1
)
SELECT id AS kept_id, * EXCLUDE (id, written_at) FROM stored_approaches ANTI JOIN reloaded USING (date)
UNION ALL BY NAME
SELECT * FROM reloaded
