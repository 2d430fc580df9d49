WITH reports AS (
    SELECT name, date, written_at, miss_distance::DOUBLE AS km, row_number() OVER written AS report_no,
           miss_distance IS DISTINCT FROM lag(miss_distance) OVER written AS changed
    FROM keyed_rows
    WHERE isfinite(miss_distance) AND miss_distance > 0
    WINDOW written AS (PARTITION BY name, date ORDER BY written_at, id)
)
SELECT name, date, arg_min(km, report_no) AS first_km, arg_max(km, report_no) AS latest_km,
       latest_km / first_km - 1 AS relative_change, count(DISTINCT km) AS estimates,
       max(written_at) FILTER (changed) AS settled_at
FROM reports
GROUP BY name, date
HAVING abs(relative_change) >= 0.001
