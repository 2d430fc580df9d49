WITH taken AS (SELECT * FROM approaches WHERE flag AND distance IS NOT NULL)
SELECT a.name, a.date, a.distance AS miss_distance, max(b.day) AS last_as_close,
       (a.day - max(b.day))::INTEGER AS days_since, max(b.day) IS NULL AS is_record
FROM taken a
LEFT JOIN (SELECT day, min(distance) AS distance FROM taken GROUP BY day) b
    ON b.day < a.day AND b.distance <= a.distance
GROUP BY a.name, a.date, a.day, a.distance
