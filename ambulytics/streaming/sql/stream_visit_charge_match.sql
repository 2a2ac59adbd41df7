SELECT DISTINCT tx_id, appt_date, csn, cpt_code, post_date, amount,
       (post_date - appt_date)::INT AS days_to_post
FROM charges JOIN {{completed_visits}} ON csn = pat_enc_csn_id
WHERE days_to_post BETWEEN 0 AND 30
