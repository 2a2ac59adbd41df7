SELECT pat_enc_csn_id, max(patient_status) AS patient_status, count(DISTINCT tx_id) AS visit_lines,
       min(orig_service_date) AS first_service_date,
       EXISTS (FROM appointment WHERE csn = pat_enc_csn_id) AS has_appointment
FROM {{classed_charges}}
WHERE patient_status IS NOT NULL AND pat_enc_csn_id IS NOT NULL
  AND orig_service_date >= DATE '2022-01-01'
GROUP BY 1
