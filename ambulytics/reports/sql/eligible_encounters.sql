SELECT c.pat_enc_csn_id, mrn, patient_status, cpt_code, proc_name AS procedure, department_name,
       activity_name, subdivision_name, provider_specialty, d.month_start,
       year(appt_time)::INT AS calendar_year,
       d.calendar_year || '_Q' || d.calendar_quarter_of_year AS year_quarter,
       appt_made_date, appt_time, appt_date, strftime(d.month_start, '%Y_%m') AS year_month,
       days_to_appt, CASE WHEN wait > 10 THEN 'over 10' ELSE '10 or less' END AS appt_tat
FROM {{classed_charges}} c
JOIN appointment a ON a.csn = c.pat_enc_csn_id
JOIN dim_date d ON d.calendar_date = a.appt_date
LEFT JOIN dim_procedure USING (proc_id)
LEFT JOIN {{lead_days}} USING (days_to_appt)
WHERE patient_status IS NOT NULL AND orig_service_date >= DATE '2022-01-01'
QUALIFY 1 = row_number() OVER (
    PARTITION BY csn
    ORDER BY patient_status = 'follow_up', cpt_code, proc_name NULLS FIRST,
             appt_date DESC, appt_time DESC, activity_name DESC, appt_made_date DESC,
             days_to_appt DESC, department_name DESC, mrn DESC, provider_specialty DESC,
             subdivision_name DESC)
