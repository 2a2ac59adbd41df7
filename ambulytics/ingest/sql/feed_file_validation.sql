WITH good AS (
    SELECT file_name, line_no, csn, count(*) OVER (PARTITION BY drop_date, file_name, csn) AS copies
    FROM {{well_formed_lines}}
)
SELECT drop_date, file_name, count(*) FILTER (line_no <> 1) AS data_lines,
       data_lines - count(csn) AS bad_lines,
       count(DISTINCT csn) FILTER (copies > 1) AS repeated_csns,
       bad_lines <= 10 AND repeated_csns = 0 AS accepted
FROM appointment_feed LEFT JOIN good USING (file_name, line_no) GROUP BY 1, 2
