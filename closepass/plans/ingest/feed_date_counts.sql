SELECT response_id, date AS feed_date, len(d.objects) AS objects,
       len([x FOR x IN d.objects IF json_extract(x, '$.is_potentially_hazardous_asteroid')::VARCHAR = 'true'])
           AS hazardous,
       (TRY_CAST(date AS DATE)::VARCHAR = date AND TRY_CAST(date AS DATE) BETWEEN start_date AND end_date) IS TRUE
           AS in_window
FROM feed_dates d
