SELECT * FROM etl_file_log
UNION ALL
SELECT src_import_date, nullif(count(*) FILTER (action = 'INSERT'), 0),
       nullif(count(*) FILTER (action = 'UPDATE'), 0), file_name
FROM {{load_change_capture}} GROUP BY ALL
