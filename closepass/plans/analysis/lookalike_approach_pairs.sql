SELECT a.date, a.name AS name_a, b.name AS name_b,
       abs(a.speed - b.speed) / greatest(a.speed, b.speed) AS velocity_gap,
       abs(a.distance - b.distance) / greatest(a.distance, b.distance) AS distance_gap
FROM approaches a JOIN approaches b ON a.date = b.date AND a.name < b.name
WHERE velocity_gap <= 0.001 AND distance_gap <= 0.001
