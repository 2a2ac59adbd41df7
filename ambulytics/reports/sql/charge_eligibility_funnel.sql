SELECT year(orig_service_date)::INT AS service_year,
       CASE WHEN coalesce(year(orig_service_date) < 2022, true) THEN 'service_date'
            WHEN patient_status IS NULL THEN 'other_code'
            WHEN NOT EXISTS (FROM appointment WHERE csn = pat_enc_csn_id) THEN 'no_appointment'
            WHEN NOT EXISTS (FROM appointment JOIN dim_date ON appt_date = calendar_date
                             WHERE csn = pat_enc_csn_id) THEN 'off_calendar'
            ELSE 'eligible' END AS outcome,
       count(*) AS charge_lines, count(DISTINCT pat_enc_csn_id) AS encounters
FROM {{classed_charges}} GROUP BY 1, 2
