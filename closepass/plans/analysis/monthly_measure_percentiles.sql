SELECT month_start, hazardous, measure, count(*) AS n, quantile_cont(value, 0.05) AS p05,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95
FROM monthly_values
GROUP BY month_start, hazardous, measure
