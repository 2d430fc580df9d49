SELECT year(day)::INTEGER AS approach_year, name, date, size AS estimated_diameter_max,
       speed AS relative_velocity, distance AS miss_distance
FROM approaches a
WHERE size + speed + distance IS NOT NULL AND NOT EXISTS (
    FROM approaches b
    WHERE year(b.day) = year(a.day) AND b.size >= a.size AND b.speed >= a.speed AND b.distance <= a.distance
      AND (b.size > a.size OR b.speed > a.speed OR b.distance < a.distance)
)
