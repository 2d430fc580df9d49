SELECT name, count(*) AS approaches, min(day) AS first_day, max(day) AS last_day, min(distance) AS closest_km,
       first(day ORDER BY distance, day) FILTER (distance IS NOT NULL) AS closest_day,
       last(size ORDER BY day) FILTER (size IS NOT NULL) AS diameter_km,
       last(flag ORDER BY day) FILTER (flag IS NOT NULL) AS hazardous_now,
       bool_or(flag IS TRUE) AS ever_hazardous
FROM approaches
GROUP BY name
