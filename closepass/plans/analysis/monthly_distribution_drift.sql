WITH samples AS (
    SELECT measure, month_start, value, true AS own FROM monthly_values
    UNION ALL
    SELECT measure, (month_start + INTERVAL 1 MONTH)::DATE, value, false FROM monthly_values
),
steps AS (
    SELECT measure, month_start,
           count(*) FILTER (own) OVER whole AS n, count(*) FILTER (NOT own) OVER whole AS n_previous,
           count(*) FILTER (own) OVER so_far AS below, count(*) FILTER (NOT own) OVER so_far AS below_previous
    FROM samples
    WINDOW whole AS (PARTITION BY measure, month_start), so_far AS (whole ORDER BY value)
)
SELECT measure, month_start, n, n_previous, max(abs(below / n - below_previous / n_previous)) AS ks_distance
FROM steps
WHERE n > 0 AND n_previous > 0
GROUP BY measure, month_start, n, n_previous
