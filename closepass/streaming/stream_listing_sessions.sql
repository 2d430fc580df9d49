WITH gaps AS (
    SELECT name, sent_at, is_potentially_hazardous,
           sent_at > lag(sent_at) OVER (PARTITION BY name ORDER BY sent_at) + INTERVAL 36 HOUR AS after_silence
    FROM records
    WHERE name IS NOT NULL
)
SELECT name, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS messages,
       count(*) FILTER (is_potentially_hazardous) AS hazardous_messages
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY name ORDER BY sent_at) AS session_no FROM gaps)
GROUP BY name, session_no
