SELECT date::DATE AS day, count(*) AS listed,
       count(sent_at) AS published,
       avg(date_diff('microsecond', fetched_at, sent_at)) / 1e6 AS mean_seconds_to_topic,
       max(date_diff('microsecond', fetched_at, sent_at)) / 1e6 AS most_seconds_to_topic,
       count(written_at) AS "stored",
       avg(date_diff('microsecond', fetched_at, written_at)) / 1e6 AS mean_seconds_to_table,
       max(date_diff('microsecond', fetched_at, written_at)) / 1e6 AS most_seconds_to_table
FROM (SELECT name, date, min(fetched_at) AS fetched_at FROM keyed_listings GROUP BY name, date)
LEFT JOIN (SELECT name, date, min(sent_at) AS sent_at FROM keyed_records GROUP BY ALL) USING (name, date)
LEFT JOIN (SELECT name, date, min(written_at) AS written_at FROM keyed_rows GROUP BY ALL) USING (name, date)
GROUP BY date
