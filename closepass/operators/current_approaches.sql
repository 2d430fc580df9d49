-- Shared definitions: the stored rows that have a name and a real date, and the approaches among them.
keyed_rows AS (
    SELECT *, TRY_CAST(date AS DATE) AS day
    FROM stored_approaches
    WHERE name IS NOT NULL AND length(date) = 10 AND TRY_CAST(date AS DATE)::VARCHAR = date
),
newest_rows AS (
    SELECT *, count(*) OVER (PARTITION BY name, date) AS copies
    FROM keyed_rows
    QUALIFY row_number() OVER (PARTITION BY name, date ORDER BY written_at DESC, id DESC) = 1
),
approaches AS (
    SELECT name, date, day, is_potentially_hazardous AS flag,
           if(isfinite(estimated_diameter_min) AND estimated_diameter_min > 0,
              estimated_diameter_min::DOUBLE, NULL) AS least_size,
           if(isfinite(estimated_diameter_max) AND estimated_diameter_max > 0,
              estimated_diameter_max::DOUBLE, NULL) AS size,
           if(isfinite(relative_velocity) AND relative_velocity > 0, relative_velocity::DOUBLE, NULL) AS speed,
           if(isfinite(miss_distance) AND miss_distance > 0, miss_distance::DOUBLE, NULL) AS distance
    FROM newest_rows
),
monthly_values AS (
    SELECT * FROM (
        SELECT date_trunc('month', day)::DATE AS month_start, flag IS TRUE AS hazardous,
               unnest(['estimated_diameter_min', 'estimated_diameter_max', 'relative_velocity', 'miss_distance'])
                   AS measure,
               unnest([least_size, size, speed, distance]) AS value
        FROM approaches
    )
    WHERE value IS NOT NULL
)
