SELECT patient_name, mrn, pat_enc_csn_id, auth_md_name, auth_prov_id, protocol_name,
       subdivision_name, fiscal_period, fiscal_year, calendar_month_and_year,
       count(*) FILTER (kind = 'back office lab') AS back_office_lab,
       count(*) FILTER (kind = 'imaging') AS imaging,
       count(*) FILTER (kind = 'lab') AS lab,
       count(*) FILTER (kind = 'medications') AS medications,
       count(*) FILTER (kind = 'micro') AS micro,
       count(*) FILTER (kind = 'procedures') AS procedures,
       count(*) FILTER (kind = 'referral') AS referral
FROM {{typed_orders}} GROUP BY ALL
