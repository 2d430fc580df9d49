SELECT s.id,
       coalesce(s.relative_velocity, TRY_CAST(l.relative_velocity AS FLOAT),
                (l.relative_velocity * 'inf'::DOUBLE)::FLOAT) AS relative_velocity,
       coalesce(s.miss_distance, TRY_CAST(l.miss_distance AS FLOAT),
                (l.miss_distance * 'inf'::DOUBLE)::FLOAT) AS miss_distance,
       l.response_id AS donor_response_id
FROM stored_approaches s
LEFT JOIN listings l ON l.name = s.name AND l.date = s.date AND l.fetched_at <= s.written_at
WHERE s.name IS NOT NULL AND s.date IS NOT NULL AND (s.relative_velocity IS NULL OR s.miss_distance IS NULL)
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY fetched_at DESC, response_id DESC, list_position DESC) = 1
