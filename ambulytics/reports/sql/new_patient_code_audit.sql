SELECT e.pat_enc_csn_id, e.mrn, e.provider_specialty, e.appt_date, count(*) AS prior_visits,
       max(v.appt_date) AS last_prior_date, (e.appt_date - last_prior_date)::INT AS days_since_prior
FROM {{eligible_encounters}} e JOIN {{completed_visits}} v USING (mrn, provider_specialty)
WHERE e.patient_status = 'new_patient' AND v.csn <> e.pat_enc_csn_id
  AND v.appt_date < e.appt_date AND v.appt_date >= e.appt_date - INTERVAL 3 YEAR
GROUP BY 1, 2, 3, 4
