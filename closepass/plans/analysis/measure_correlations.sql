WITH pairs AS (
    SELECT flag IS TRUE AS hazardous,
           unnest(['estimated_diameter_max', 'estimated_diameter_max', 'relative_velocity']) AS x_measure,
           unnest(['relative_velocity', 'miss_distance', 'miss_distance']) AS y_measure,
           log10(unnest([size, size, speed])) AS x, log10(unnest([speed, distance, distance])) AS y
    FROM approaches
)
SELECT * EXCLUDE (both_vary) FROM (
    SELECT hazardous, x_measure, y_measure, count(x + y) AS n,
           least(count(DISTINCT x) FILTER (y IS NOT NULL), count(DISTINCT y) FILTER (x IS NOT NULL)) > 1 AS both_vary,
           if(both_vary, corr(y, x), NULL) AS correlation,
           if(both_vary, regr_slope(y, x), NULL) AS slope,
           if(both_vary, regr_intercept(y, x), NULL) AS intercept
    FROM pairs
    GROUP BY hazardous, x_measure, y_measure
)
