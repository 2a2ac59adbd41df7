SELECT file_name, line_no, csn, lag(lower(rtrim(appt_status, ' '))) OVER w AS old_status,
       lower(rtrim(appt_status, ' ')) AS new_status, lag(drop_date) OVER w AS previous_drop_date,
       drop_date
FROM {{sent_rows}} WINDOW w AS (PARTITION BY csn ORDER BY drop_date, file_name, line_no)
QUALIFY previous_drop_date IS NOT NULL AND old_status IS DISTINCT FROM new_status
