SELECT *, (SELECT count(DISTINCT tx_id) FROM charges WHERE pat_enc_csn_id = csn) AS other_lines,
       (SELECT count(*) FROM dim_date
        WHERE isbusinessday AND calendar_date >= appt_date AND calendar_date < DATE '2025-02-10'
       )::INT AS business_days_open
FROM (SELECT csn, min(appt_date) AS appt_date, min(department_name) AS department_name
      FROM {{completed_visits}}
      WHERE appt_date BETWEEN DATE '2022-01-01' AND DATE '2025-02-10' GROUP BY 1)
WHERE NOT EXISTS (
    FROM {{classed_charges}} WHERE pat_enc_csn_id = csn AND patient_status IS NOT NULL)
