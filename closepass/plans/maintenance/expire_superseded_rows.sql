SELECT id, name, date, written_at
FROM stored_approaches s
WHERE coalesce(
    date, name, close_approach_date, is_potentially_hazardous::VARCHAR,
    coalesce(estimated_diameter_min, estimated_diameter_max, relative_velocity, miss_distance)::VARCHAR
) IS NOT NULL
AND NOT (
    written_at < (SELECT max(written_at) - INTERVAL 30 DAY FROM stored_approaches)
    AND EXISTS (
        FROM stored_approaches n
        WHERE n.name = s.name AND n.date = s.date AND (n.written_at, n.id) > (s.written_at, s.id)
    )
)
