SELECT department_name, month_start,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'canceled') AS canceled,
       count(*) FILTER (status = 'no show') AS no_show,
       count(*) FILTER (status = 'scheduled') AS scheduled,
       count(*) - completed - canceled - no_show - scheduled AS other_status,
       count(*) FILTER (status = 'canceled' AND appt_canc_dttm > appt_time - INTERVAL 24 HOUR)
           AS late_canceled,
       no_show / nullif(completed + no_show, 0) AS no_show_rate,
       late_canceled / nullif(canceled, 0) AS late_cancel_rate
FROM {{flagged_appointments}} GROUP BY 1, 2
