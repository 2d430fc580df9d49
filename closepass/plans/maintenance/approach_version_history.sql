WITH copies AS (
    SELECT *, row_number() OVER written AS copy_no, count(*) OVER (PARTITION BY name, date) AS all_copies,
           lag(content) OVER written AS previous_content
    FROM (
        SELECT *, struct_pack(estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
                              close_approach_date, relative_velocity, miss_distance) AS content
        FROM keyed_rows
    )
    WINDOW written AS (PARTITION BY name, date ORDER BY written_at, id)
)
SELECT date, name, content.*,
       row_number() OVER versions::INTEGER AS version,
       written_at AS valid_from,
       lead(written_at) OVER versions AS valid_to,
       lead(copy_no, 1, all_copies + 1) OVER versions - copy_no AS copies
FROM copies
WHERE content IS DISTINCT FROM previous_content
WINDOW versions AS (PARTITION BY name, date ORDER BY copy_no)
