WITH openers AS (
    FROM {{sent_rows}}
    WINDOW w AS (PARTITION BY csn ORDER BY drop_date, file_name, line_no)
    QUALIFY row_number() OVER w = 1 OR appt_status IS DISTINCT FROM lag(appt_status) OVER w
         OR appt_time IS DISTINCT FROM lag(appt_time) OVER w
         OR payor_id IS DISTINCT FROM lag(payor_id) OVER w
)
SELECT csn, (row_number() OVER v)::INT AS version_no, appt_status, appt_time, payor_id,
       drop_date AS valid_from, lead(drop_date) OVER v AS valid_to
FROM openers WINDOW v AS (PARTITION BY csn ORDER BY drop_date, file_name, line_no)
