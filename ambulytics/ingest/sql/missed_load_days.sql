SELECT regexp_replace(file_name, '_[0-9]{8}\.txt$', '') AS feed, calendar_date AS missed_date,
       max(import_date) FILTER (import_date < calendar_date) AS last_load_date,
       min(import_date) FILTER (import_date > calendar_date) AS next_load_date,
       (SELECT count(*) FROM appointment_raw WHERE data_import_date = calendar_date) AS landing_rows
FROM etl_file_log, dim_date WHERE calendar_date <= DATE '2025-02-10' GROUP BY 1, 2
HAVING last_load_date IS NOT NULL AND NOT bool_or(import_date = calendar_date)
