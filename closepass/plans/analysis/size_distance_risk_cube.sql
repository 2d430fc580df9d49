SELECT coalesce(by_size, 'all') AS size_class, coalesce(by_distance, 'all') AS distance_class,
       coalesce(by_flag, 'all') AS hazard_class,
       count(*) AS approaches, count(DISTINCT name) AS objects, avg(speed) AS mean_velocity
FROM (
    SELECT name, speed,
           CASE WHEN size < 0.05 THEN 'small' WHEN size < 0.14 THEN 'medium' WHEN size < 1 THEN 'large'
                WHEN size >= 1 THEN 'giant' ELSE 'unknown' END AS by_size,
           CASE WHEN distance < 384400 THEN 'lunar' WHEN distance < 7500000 THEN 'near'
                WHEN distance >= 7500000 THEN 'far' ELSE 'unknown' END AS by_distance,
           CASE WHEN flag THEN 'yes' WHEN NOT flag THEN 'no' ELSE 'unknown' END AS by_flag
    FROM approaches
)
GROUP BY CUBE (by_size, by_distance, by_flag)
HAVING count(*) > 0
