SELECT name, date,
       count(*) FILTER (stage = 'feed') AS listed,
       count(*) FILTER (stage = 'topic') AS published,
       count(*) FILTER (stage = 'table') AS "stored",
       CASE
           WHEN listed + published = 0 THEN 'table_only'
           WHEN listed = 0 THEN 'not_listed'
           WHEN published = 0 THEN 'not_published'
           WHEN "stored" = 0 THEN 'not_stored'
           ELSE 'everywhere'
       END AS status
FROM (
    SELECT name, date, 'feed' AS stage FROM keyed_listings
    UNION ALL SELECT name, date, 'topic' FROM keyed_records
    UNION ALL SELECT name, date, 'table' FROM keyed_rows
)
GROUP BY name, date
