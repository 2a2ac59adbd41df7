-- One row per text value in the landing table, nulls included.
SELECT month_start, column_name, text
FROM (SELECT date_trunc('month', appt_time)::DATE AS month_start, COLUMNS(*)::VARCHAR
      FROM appointment_raw)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (month_start))))
WHERE column_name IN (
    SELECT column_name FROM (DESCRIBE appointment_raw) WHERE column_type = 'VARCHAR')
