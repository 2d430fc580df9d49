WITH matches AS (
    SELECT rule_id, name, day, count(day) OVER (PARTITION BY rule_id, day) AS on_that_day
    FROM alert_rules LEFT JOIN approaches
        ON (object_name IS NULL OR name = object_name)
        AND (hazardous_only IS NOT TRUE OR flag)
        AND (min_diameter_km IS NULL OR size >= min_diameter_km)
        AND (max_miss_km IS NULL OR distance <= max_miss_km)
        AND (min_velocity_kms IS NULL OR speed >= min_velocity_kms)
        AND day BETWEEN coalesce(valid_from, day) AND coalesce(valid_to, day)
)
SELECT rule_id, count(name) AS alerts, count(DISTINCT name) AS objects, count(DISTINCT day) AS alert_days,
       first(day ORDER BY on_that_day DESC, day) AS busiest_day
FROM matches
GROUP BY rule_id
