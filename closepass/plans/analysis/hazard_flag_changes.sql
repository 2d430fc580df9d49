SELECT name, date, previous_day::VARCHAR AS previous_date, (day - previous_day)::INTEGER AS days_between,
       if(flag, 'raised', 'lowered') AS direction,
       row_number() OVER (PARTITION BY name ORDER BY day)::INTEGER AS change_no
FROM (
    SELECT *, lag(flag) OVER by_day AS previous_flag, lag(day) OVER by_day AS previous_day
    FROM approaches
    WHERE flag IS NOT NULL
    WINDOW by_day AS (PARTITION BY name ORDER BY day)
)
WHERE flag <> previous_flag
