WITH views AS (
    SELECT name, date, is_potentially_hazardous AS flag,
           if(isfinite(miss_distance) AND miss_distance > 0, miss_distance, NULL) AS km
    FROM keyed_listings
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, name, date ORDER BY fetched_at DESC, response_id DESC, list_position DESC
    ) = 1
)
SELECT name, date, count(*) AS feeds,
       count(*) FILTER (flag) AS say_hazardous, count(*) FILTER (NOT flag) AS say_harmless,
       min(km) AS least_km, max(km) AS greatest_km, 1 - min(km) / max(km) AS distance_gap,
       (distance_gap >= 0.001 OR count(DISTINCT flag) = 2) IS TRUE AS disagree
FROM views
GROUP BY name, date
HAVING count(*) > 1
