WITH stages AS (
    SELECT if(lower(rtrim(department_name, ' ')) = 'null', NULL, department_name) AS department,
           date_trunc('month', appt_time)::DATE AS month_start,
           unnest(['waiting_room', 'nurse', 'waiting_provider', 'provider', 'whole_visit'])
               AS stage,
           epoch(unnest([roomed_dttm - checkin_dttm, nurse_leave_dttm - roomed_dttm,
                         phys_enter_dttm - nurse_leave_dttm, visit_end_dttm - phys_enter_dttm,
                         checkout_dttm - checkin_dttm])) / 60 AS minutes
    FROM appointment_raw
    WHERE lower(rtrim(appt_status, ' ')) = 'completed' AND appt_time IS NOT NULL
)
SELECT department AS department_name, month_start, stage,
       count(*) FILTER (minutes IS NULL) AS incomplete, count(*) FILTER (minutes < 0) AS reversed,
       count(*) FILTER (minutes >= 0) AS measured,
       quantile_cont(minutes, 0.5) FILTER (minutes >= 0) AS median_minutes,
       quantile_cont(minutes, 0.9) FILTER (minutes >= 0) AS p90_minutes
FROM stages GROUP BY ALL
