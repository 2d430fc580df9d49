WITH newest AS (
    SELECT name, date, json_extract(listing, '$.close_approach_data[*]') AS entries
    FROM listings
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY name, date ORDER BY fetched_at DESC, response_id DESC, list_position DESC
    ) = 1
),
entries AS (
    SELECT name, date, entry_position, entry ->> 'close_approach_date' AS close_approach_date,
           TRY_CAST(regexp_extract(
               json_extract(entry, '$.relative_velocity.kilometers_per_second'),
               '^"(-?\d+(\.\d+)?([eE][-+]?\d+)?)"$', 1
           ) AS DOUBLE) AS relative_velocity,
           TRY_CAST(regexp_extract(
               json_extract(entry, '$.miss_distance.kilometers'), '^"(-?\d+(\.\d+)?([eE][-+]?\d+)?)"$', 1
           ) AS DOUBLE) AS miss_distance
    FROM (
        SELECT name, date, unnest(entries) AS entry,
               (generate_subscripts(entries, 1) - 1)::INTEGER AS entry_position
        FROM newest
    )
)
SELECT * EXCLUDE (km),
       km IS NOT NULL AND row_number() OVER (PARTITION BY name, date ORDER BY km NULLS LAST, entry_position) = 1
           AS is_closest
FROM (SELECT *, if(isfinite(miss_distance) AND miss_distance > 0, miss_distance, NULL) AS km FROM entries)
