WITH snapshots AS (
    SELECT DISTINCT feed_id, response_id, fetched_at, start_date, end_date FROM feed_dates
),
last_listings AS (
    SELECT feed_id, name, date, fetched_at, response_id
    FROM keyed_listings
    WHERE TRY_CAST(date AS DATE) BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY feed_id, name, date ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT l.feed_id, name, date, l.response_id AS last_listed_in,
       first(s.response_id ORDER BY s.fetched_at, s.response_id) AS withdrawn_in,
       count(s.response_id) = 0 AS active
FROM last_listings l
LEFT JOIN snapshots s
    ON s.feed_id = l.feed_id AND TRY_CAST(date AS DATE) BETWEEN s.start_date AND s.end_date
    AND (s.fetched_at, s.response_id) > (l.fetched_at, l.response_id)
GROUP BY l.feed_id, name, date, l.response_id
