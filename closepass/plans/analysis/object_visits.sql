WITH numbered AS (
    SELECT *, count(*) FILTER (gap > 1) OVER (PARTITION BY name ORDER BY day) AS visit
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY name ORDER BY day) AS gap FROM approaches)
)
SELECT name, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS visit_days,
       min(distance) AS closest_km, first(gap ORDER BY day)::INTEGER AS days_since_previous
FROM numbered
GROUP BY name, visit
