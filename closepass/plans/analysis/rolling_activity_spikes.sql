WITH counts AS (
    SELECT day, count(name) AS n
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM approaches)
    LEFT JOIN approaches USING (day)
    GROUP BY day
)
SELECT day, n AS approaches, (sum(n) OVER (ORDER BY day ROWS 7 PRECEDING))::BIGINT AS window_total,
       if(count(*) OVER baseline = 28, avg(n) OVER baseline, NULL) AS baseline_mean,
       if(count(*) OVER baseline = 28, stddev_samp(n) OVER baseline, NULL) AS baseline_sd,
       CASE WHEN n > baseline_mean + 3 * baseline_sd THEN 'spike' WHEN n = 0 AND baseline_mean >= 5 THEN 'silent' END
           AS signal
FROM counts
WINDOW baseline AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
