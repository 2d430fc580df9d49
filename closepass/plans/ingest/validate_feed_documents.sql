SELECT response_id,
       count(list_position) AS listings,
       count(*) FILTER (l.broken) AS broken,
       count(*) FILTER (has_null AND NOT l.broken) AS with_nulls,
       CASE WHEN count(list_position) = 0 THEN 'empty' WHEN bool_or(l.broken) THEN 'drop' ELSE 'publish' END
           AS verdict
FROM responses LEFT JOIN listings l USING (response_id)
WHERE good
GROUP BY response_id
