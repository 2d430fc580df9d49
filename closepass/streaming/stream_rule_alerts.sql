SELECT DISTINCT rule_id, name, date
FROM alert_rules JOIN keyed_records
    ON (object_name IS NULL OR name = object_name)
    AND (hazardous_only IS NOT TRUE OR flag)
    AND (min_diameter_km IS NULL OR size >= min_diameter_km)
    AND (max_miss_km IS NULL OR distance <= max_miss_km)
    AND (min_velocity_kms IS NULL OR speed >= min_velocity_kms)
    AND day BETWEEN coalesce(valid_from, day) AND coalesce(valid_to, day)
