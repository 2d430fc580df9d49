WITH weeks AS (
    SELECT date_trunc('week', day)::DATE AS week_start, count(*) AS approaches, count(DISTINCT name) AS objects,
           count(*) FILTER (flag) AS hazardous, count(*) FILTER (distance < 384400) AS inside_moon,
           first(name ORDER BY distance, name) FILTER (flag AND distance IS NOT NULL) AS nearest_hazard,
           min(distance) FILTER (flag) AS nearest_hazard_km
    FROM approaches
    GROUP BY week_start
)
SELECT w.*, w.hazardous - coalesce(p.hazardous, 0) AS hazardous_change
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7
