SELECT partition_id, msg_offset, m.name, m.date, count(h.day) AS earlier_approaches, max(h.day) AS previous_day,
       min(h.distance) AS closest_before_km, m.distance < min(h.distance) AS closer_than_ever
FROM keyed_records m LEFT JOIN approaches h ON h.name = m.name AND h.day < m.day
GROUP BY partition_id, msg_offset, m.name, m.date, m.distance
