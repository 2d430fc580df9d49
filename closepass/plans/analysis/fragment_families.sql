WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.date, a.name, b.name AS other
    FROM approaches a JOIN approaches b ON a.date = b.date AND a.name <> b.name
    WHERE abs(a.speed - b.speed) / greatest(a.speed, b.speed) <= 0.001
      AND abs(a.distance - b.distance) / greatest(a.distance, b.distance) <= 0.001
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.date, r.name, l.other FROM reached r JOIN links l ON l.date = r.date AND l.name = r.other
)
SELECT date, name, family_name, count(*) OVER kin AS members, count(*) FILTER (flag) OVER kin AS hazardous_members
FROM (SELECT date, name, min(other) AS family_name FROM reached GROUP BY date, name)
JOIN approaches USING (date, name)
WINDOW kin AS (PARTITION BY date, family_name)
