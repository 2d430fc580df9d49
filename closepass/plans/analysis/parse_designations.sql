WITH kinds AS (
    SELECT DISTINCT name, CASE
        WHEN regexp_full_match(name, '\(\d{4} [A-Z]+\d*\)') THEN 'provisional'
        WHEN regexp_full_match(name, '\d{1,18} \(\d{4} [A-Z]+\d*\)') THEN 'numbered'
        WHEN regexp_full_match(name, '\d{1,18} [^() ]+( +[^() ]+)* \(\d{4} [A-Z]+\d*\)') THEN 'named'
        ELSE 'other'
    END AS name_kind
    FROM stored_approaches
    WHERE name IS NOT NULL
)
SELECT name, name_kind,
       if(name_kind IN ('numbered', 'named'), TRY_CAST(split_part(name, ' ', 1) AS BIGINT), NULL) AS catalog_number,
       if(name_kind = 'named', regexp_extract(name, '^\d+ ([^(]*) \(', 1), NULL) AS proper_name,
       if(name_kind <> 'other', TRY_CAST(regexp_extract(name, '\((\d{4})', 1) AS INTEGER), NULL) AS designation_year,
       if(name_kind <> 'other', regexp_extract(name, '(\w+)\)$', 1), NULL) AS designation_code
FROM kinds
