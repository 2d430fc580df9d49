SELECT partition_id, msg_offset, date, name, estimated_diameter_min, estimated_diameter_max,
       is_potentially_hazardous, close_approach_date, relative_velocity, miss_distance
FROM records LEFT JOIN (
    SELECT partition_id, last(next_offset ORDER BY committed_at, commit_id) AS resume_point
    FROM offset_commits
    GROUP BY partition_id
) USING (partition_id)
WHERE msg_offset >= coalesce(resume_point, msg_offset)
