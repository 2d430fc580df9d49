WITH copies AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY name, date ORDER BY written_at, id)
        AS is_change
    FROM (
        SELECT *, struct_pack(estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
                              close_approach_date, relative_velocity, miss_distance) AS content,
               written_at <= '2024-03-01' AS known
        FROM keyed_rows
    )
)
SELECT date, name, unnest(last(content ORDER BY written_at, id) FILTER (known)),
       (count(*) FILTER (known))::INTEGER AS version,
       max(written_at) FILTER (known) AS valid_from, min(written_at) FILTER (NOT known) AS valid_to
FROM copies
WHERE is_change
GROUP BY date, name
HAVING bool_or(known)
