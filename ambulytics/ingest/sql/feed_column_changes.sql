WITH uncleaned AS (FROM appointment_raw),
last_sent AS (
    SELECT DISTINCT ON (csn) * EXCLUDE (drop_date, file_name, line_no) FROM {{sent_rows}}
    ORDER BY drop_date DESC, file_name DESC, line_no DESC
), pairs AS (
    FROM (FROM (SELECT COLUMNS(*)::VARCHAR FROM {{cleaned_once}})
          UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (csn)))))
    JOIN (FROM (SELECT COLUMNS(*)::VARCHAR FROM last_sent)
          UNPIVOT INCLUDE NULLS (sent FOR column_name IN (COLUMNS(* EXCLUDE (csn)))))
    USING (csn, column_name)
)
SELECT column_name, count(csn) FILTER (stored IS NULL AND sent IS NOT NULL) AS filled,
       count(csn) FILTER (stored IS NOT NULL AND sent IS NULL) AS erased,
       count(csn) FILTER (stored <> sent) AS changed,
       count(csn) FILTER (stored IS NOT DISTINCT FROM sent) AS unchanged
FROM (DESCRIBE appointment_raw) LEFT JOIN pairs USING (column_name)
WHERE column_name <> 'csn' GROUP BY 1
