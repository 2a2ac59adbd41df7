SELECT patient_name, mrn, pat_enc_csn_id, auth_md_name, auth_prov_id, protocol_name,
       subdivision_name, fiscal_period, fiscal_year, calendar_month_and_year, $order_type_counts
FROM $db.order_activations
GROUP BY ALL
