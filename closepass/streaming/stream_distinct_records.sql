SELECT DISTINCT date, name, estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
       close_approach_date, relative_velocity, miss_distance
FROM keyed_records
