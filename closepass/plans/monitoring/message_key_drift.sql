WITH taken AS (
    SELECT sent_at::DATE AS sent_day, list_distinct(json_keys(doc)) AS keys,
           count(*) OVER (PARTITION BY sent_at::DATE) AS of_day
    FROM messages
    WHERE doc IS NOT NULL
)
SELECT sent_day, json_key, count(*) AS messages, count(*) / of_day AS share,
       json_key IN ('date', 'name', 'estimated_diameter_min', 'estimated_diameter_max', 'is_potentially_hazardous',
                    'close_approach_date', 'relative_velocity', 'miss_distance') AS read_by_consumer,
       row_number() OVER (PARTITION BY json_key ORDER BY sent_day) = 1 AS is_new
FROM (SELECT sent_day, of_day, unnest(keys) AS json_key FROM taken)
GROUP BY sent_day, json_key, of_day
