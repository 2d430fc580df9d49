SELECT response_id, list_position, source_id, date, name, estimated_diameter_min, estimated_diameter_max,
       is_potentially_hazardous, close_approach_date, relative_velocity, miss_distance,
       name IS NOT NULL AND estimated_diameter_min IS NOT NULL AND estimated_diameter_max IS NOT NULL
           AND is_potentially_hazardous IS NOT NULL AND close_approach_date IS NOT NULL
           AND relative_velocity IS NOT NULL AND miss_distance IS NOT NULL AS complete
FROM listings
