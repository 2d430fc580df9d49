SELECT * EXCLUDE (written_at),
       if(length(date) = 10 AND TRY_CAST(date AS DATE)::VARCHAR = date, left(date, 7), 'unknown') AS export_month
FROM stored_approaches
