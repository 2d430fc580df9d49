WITH texts AS (
    SELECT unnest(['date', 'close_approach_date', 'name', 'is_potentially_hazardous']) AS field,
           unnest([date, close_approach_date, name, is_potentially_hazardous::VARCHAR]) AS text
    FROM stored_approaches
),
numbers AS (
    SELECT unnest(['estimated_diameter_min', 'estimated_diameter_max', 'relative_velocity', 'miss_distance'])
               AS field,
           unnest([estimated_diameter_min, estimated_diameter_max, relative_velocity, miss_distance])::DOUBLE
               AS number
    FROM stored_approaches
),
cells AS (
    SELECT *, CASE field
        WHEN 'is_potentially_hazardous' THEN true
        WHEN 'name' THEN replace(text, ' ', '') <> ''
        ELSE length(text) = 10 AND TRY_CAST(text AS DATE)::VARCHAR IS NOT DISTINCT FROM text
    END AS is_valid
    FROM texts
    UNION ALL BY NAME
    SELECT *, isfinite(number) AND number > 0 AS is_valid FROM numbers
)
SELECT f.field, count(c.field) AS total, count(c.field) - count(text) - count(number) AS null_values,
       count(DISTINCT text) + count(DISTINCT number) AS distinct_values,
       count(*) FILTER (NOT is_valid) AS invalid_values,
       min(number) FILTER (is_valid) AS least_valid, max(number) FILTER (is_valid) AS greatest_valid
FROM unnest(['date', 'name', 'estimated_diameter_min', 'estimated_diameter_max', 'is_potentially_hazardous',
             'close_approach_date', 'relative_velocity', 'miss_distance']) f(field)
LEFT JOIN cells c ON c.field = f.field
GROUP BY f.field
