WITH RECURSIVE calendar AS (
    SELECT unnest(generate_series(min(start_date), max(end_date), INTERVAL 1 DAY))::DATE AS day
    FROM feed_responses
),
missing AS MATERIALIZED (
    SELECT feed_id, day FROM (SELECT DISTINCT feed_id FROM feed_responses), calendar
    EXCEPT
    SELECT feed_id, day FROM responses JOIN calendar ON day BETWEEN start_date AND end_date
    WHERE good AND json_type(doc, '$.near_earth_objects') = 'OBJECT'
),
requests AS (
    SELECT feed_id, min(day) AS start_date FROM missing GROUP BY feed_id
    UNION ALL
    SELECT feed_id, min(day) FROM requests JOIN missing USING (feed_id) WHERE day > start_date + 7 GROUP BY feed_id
)
SELECT feed_id, start_date, start_date + 7 AS end_date, count(*)::INTEGER AS missing_days
FROM requests JOIN missing USING (feed_id)
WHERE day BETWEEN start_date AND start_date + 7
GROUP BY feed_id, start_date
