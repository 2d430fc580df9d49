WITH measured AS (
    UNPIVOT (SELECT estimated_diameter_min, estimated_diameter_max, relative_velocity, miss_distance FROM messages)
    ON COLUMNS(*) INTO NAME measure VALUE exact
),
errors AS (
    SELECT measure, exact, if(isfinite(exact), abs(exact - TRY_CAST(exact AS FLOAT)::DOUBLE), NULL) AS error
    FROM measured
)
SELECT measure, count(error) AS compared, count(exact) - count(error) AS overflowed,
       count(*) FILTER (error > 0) AS changed, max(error) AS max_error, avg(error) AS mean_error
FROM unnest(['estimated_diameter_min', 'estimated_diameter_max', 'relative_velocity', 'miss_distance']) m(measure)
LEFT JOIN errors USING (measure)
GROUP BY measure
