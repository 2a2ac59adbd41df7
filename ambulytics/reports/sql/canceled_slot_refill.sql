WITH flagged AS {{flagged_appointments}},
freed AS (
    SELECT dept_specialty_name, (appt_time::DATE - appt_canc_dttm::DATE)::INT AS notice_days,
           EXISTS (FROM flagged b
                   WHERE b.visit_prov_id = c.visit_prov_id AND b.appt_time = c.appt_time
                     AND b.status IS DISTINCT FROM 'canceled'
                     AND b.appt_made_date >= c.appt_canc_dttm::DATE) AS was_refilled
    FROM flagged c
    WHERE status = 'canceled' AND visit_prov_id IS NOT NULL
      AND appt_canc_dttm <= appt_time AND appt_time < DATE '2025-02-10'
)
SELECT dept_specialty_name, notice_days, count(*) AS cancellations,
       count(*) FILTER (was_refilled) AS refilled, refilled / cancellations AS refill_rate
FROM freed GROUP BY 1, 2
