WITH departments AS (
    SELECT year_quarter, department_name, count(*) AS encounters,
           count(*) FILTER (is_new) AS new_patients,
           count(*) FILTER (is_new AND appt_tat = '10 or less') AS within_ten,
           within_ten / nullif(new_patients, 0) AS within_ten_share,
           median(wait) FILTER (is_new) AS median_wait
    FROM (SELECT *, patient_status = 'new_patient' AS is_new FROM {{eligible_encounters}})
    LEFT JOIN {{lead_days}} USING (days_to_appt)
    GROUP BY 1, 2
)
SELECT *, CASE WHEN new_patients > 0 THEN
    rank() OVER (PARTITION BY year_quarter ORDER BY within_ten_share DESC) END::INT AS access_rank
FROM departments
