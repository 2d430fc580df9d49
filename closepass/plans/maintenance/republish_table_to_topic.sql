SELECT date, name,
       if(isfinite(estimated_diameter_min), estimated_diameter_min, NULL) AS estimated_diameter_min,
       if(isfinite(estimated_diameter_max), estimated_diameter_max, NULL) AS estimated_diameter_max,
       is_potentially_hazardous, close_approach_date,
       if(isfinite(relative_velocity), relative_velocity, NULL) AS relative_velocity,
       if(isfinite(miss_distance), miss_distance, NULL) AS miss_distance,
       8 AS key_count
FROM newest_rows
