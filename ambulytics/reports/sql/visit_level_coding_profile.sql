WITH lines AS (
    SELECT (SELECT min(visit_prov_id) FROM appointment WHERE csn = pat_enc_csn_id) AS prov_id, fiscal_year,
           if(cpt_code[4] = '0', 'new_patient', 'follow_up') AS patient_status, cpt_code[5]::INT AS level
    FROM (SELECT DISTINCT * FROM charges) JOIN dim_date ON calendar_date = orig_service_date
    WHERE regexp_full_match(cpt_code, '992[01][1-5] *')
      AND tx_id IN (SELECT tx_id FROM {{charge_reversal_matching}} WHERE line_state = 'standing')
), placed AS (
    SELECT lines.*, provider_specialty FROM lines LEFT JOIN dim_provider USING (prov_id)
    WHERE prov_id IS NOT NULL
), own AS (
    SELECT prov_id, fiscal_year, patient_status, provider_specialty,
           count(*) FILTER (level = 1) AS level_1, count(*) FILTER (level = 2) AS level_2,
           count(*) FILTER (level = 3) AS level_3, count(*) FILTER (level = 4) AS level_4,
           count(*) FILTER (level = 5) AS level_5, avg(level) AS mean_level
    FROM placed GROUP BY ALL
), compared AS (
    SELECT own.*, count(level) AS peer_lines, avg(level) AS peer_mean_level,
           if(count(DISTINCT level) > 1, stddev_pop(level), NULL) AS deviation
    FROM own LEFT JOIN placed peer
      ON peer.prov_id <> own.prov_id AND peer.provider_specialty = own.provider_specialty
     AND peer.fiscal_year = own.fiscal_year AND peer.patient_status = own.patient_status
    GROUP BY ALL
)
SELECT * EXCLUDE (deviation),
       (mean_level - peer_mean_level) * sqrt(level_1 + level_2 + level_3 + level_4 + level_5) / deviation
           AS z_score
FROM compared
