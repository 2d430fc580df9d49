WITH sightings AS (
    SELECT name, day, date_trunc('month', min(day) OVER (PARTITION BY name))::DATE AS cohort_month FROM keyed_rows
),
cohorts AS (SELECT cohort_month, count(DISTINCT name) AS cohort_size FROM sightings GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS months_later,
       count(DISTINCT name) AS objects, cohort_size, objects / cohort_size AS share
FROM sightings JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
