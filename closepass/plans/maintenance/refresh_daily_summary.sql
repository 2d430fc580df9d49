SELECT day, count(*) AS approaches, count(*) FILTER (flag) AS hazardous, min(distance) AS closest_km,
       max(size) AS largest_km, avg(speed) AS mean_velocity,
       day IN (SELECT day FROM keyed_rows WHERE written_at >= '2024-03-01') AS refreshed
FROM approaches
GROUP BY day
