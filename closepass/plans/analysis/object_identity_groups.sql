WITH RECURSIVE links AS MATERIALIZED (
    SELECT source_id, name, max((fetched_at, response_id, name)) AS last_seen
    FROM listings
    WHERE source_id IS NOT NULL AND name IS NOT NULL
    GROUP BY source_id, name
),
own_least AS MATERIALIZED (SELECT name, min(source_id) AS source_id FROM links GROUP BY name),
aliases AS MATERIALIZED (
    SELECT DISTINCT a.name, b.name AS other FROM links a JOIN links b USING (source_id) WHERE a.name <> b.name
),
reached AS (
    SELECT name, source_id FROM own_least
    UNION
    SELECT other, r.source_id
    FROM reached r JOIN aliases USING (name) JOIN own_least o ON o.name = other AND r.source_id < o.source_id
),
members AS (SELECT name, min(source_id) AS object_key FROM reached GROUP BY name)
SELECT name, object_key, names, source_ids, current_name
FROM members JOIN (
    SELECT object_key, count(DISTINCT name) AS names, count(DISTINCT source_id) AS source_ids,
           last(name ORDER BY last_seen) AS current_name
    FROM members JOIN links USING (name)
    GROUP BY object_key
) USING (object_key)
