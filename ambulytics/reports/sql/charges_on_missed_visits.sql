WITH missed AS (
    SELECT csn, max(appt_date) AS appt_date FROM {{flagged_appointments}}
    GROUP BY 1 HAVING count(*) = count(*) FILTER (status IN ('canceled', 'no show'))
)
SELECT csn, appt_date, count(*) AS charge_lines, sum(amount)::DECIMAL(22, 2) AS net_amount,
       count(patient_status) > 0 AS bills_visit
FROM missed JOIN (SELECT DISTINCT * FROM {{classed_charges}}) ON pat_enc_csn_id = csn
GROUP BY 1, 2 HAVING net_amount > 0
