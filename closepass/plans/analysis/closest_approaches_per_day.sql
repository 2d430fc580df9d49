SELECT date, row_number() OVER (PARTITION BY date ORDER BY distance, name)::INTEGER AS place, name,
       distance AS miss_distance, distance / 384400 AS lunar_distances, size AS estimated_diameter_max,
       speed AS relative_velocity, flag AS is_potentially_hazardous
FROM approaches
WHERE distance IS NOT NULL
QUALIFY place <= 5
