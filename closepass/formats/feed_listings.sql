-- Shared definitions: the responses with their JSON object, their date keys and their listings.
responses AS (
    SELECT *, coalesce(http_status < 400 AND doc IS NOT NULL, false) AS good
    FROM (
        SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS doc
        FROM feed_responses
    )
),
feed_dates AS (
    SELECT response_id, feed_id, start_date, end_date, fetched_at, item.key AS date,
           if(json_type(item.value) = 'ARRAY', json_extract(item.value, '$[*]'), []) AS objects
    FROM (
        SELECT *, unnest(map_entries(json_transform(doc -> 'near_earth_objects', '"MAP(VARCHAR, JSON)"'))) AS item
        FROM responses
        WHERE good
    )
),
raw_listings AS (
    SELECT *, json_extract(listing, [
        '$.name',
        '$.estimated_diameter.kilometers.estimated_diameter_min',
        '$.estimated_diameter.kilometers.estimated_diameter_max',
        '$.is_potentially_hazardous_asteroid',
        '$.close_approach_data[0].close_approach_date',
        '$.close_approach_data[0].relative_velocity.kilometers_per_second',
        '$.close_approach_data[0].miss_distance.kilometers'
    ]) AS leaf
    FROM (
        SELECT * EXCLUDE (objects), unnest(objects) AS listing,
               (generate_subscripts(objects, 1) - 1)::INTEGER AS list_position
        FROM feed_dates
    )
),
listings AS (
    SELECT * EXCLUDE (leaf),
           listing ->> 'id' AS source_id,
           leaf[1] ->> '$' AS name,
           TRY_CAST(leaf[2]::VARCHAR AS DOUBLE) AS estimated_diameter_min,
           TRY_CAST(leaf[3]::VARCHAR AS DOUBLE) AS estimated_diameter_max,
           CASE leaf[4]::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS is_potentially_hazardous,
           leaf[5] ->> '$' AS close_approach_date,
           TRY_CAST(regexp_extract(leaf[6], '^"(-?\d+(\.\d+)?([eE][-+]?\d+)?)"$', 1) AS DOUBLE)
               AS relative_velocity,
           TRY_CAST(regexp_extract(leaf[7], '^"(-?\d+(\.\d+)?([eE][-+]?\d+)?)"$', 1) AS DOUBLE)
               AS miss_distance,
           list_count(leaf) < 7 AS broken,
           list_contains(leaf::VARCHAR[], 'null') AS has_null
    FROM raw_listings
),
keyed_listings AS (
    SELECT * FROM listings
    WHERE name IS NOT NULL AND length(date) = 10 AND TRY_CAST(date AS DATE)::VARCHAR = date
)
