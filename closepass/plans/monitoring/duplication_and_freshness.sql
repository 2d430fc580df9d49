WITH per_name AS (
    SELECT day, count(*) AS copies,
           count(DISTINCT (estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
                           close_approach_date, relative_velocity, miss_distance)) AS variants,
           date_diff('microsecond', day::TIMESTAMP, min(written_at)) / 3.6e9 AS delay
    FROM keyed_rows
    GROUP BY day, name
)
SELECT day, sum(copies)::BIGINT AS stored_rows, count(*) AS approaches, sum(variants)::BIGINT AS distinct_records,
       max(copies) AS most_copies, avg(delay) AS mean_delay_hours, count(*) FILTER (delay > 48) AS late_approaches
FROM per_name
GROUP BY day
