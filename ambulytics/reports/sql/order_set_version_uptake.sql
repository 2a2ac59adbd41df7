WITH used AS (
    SELECT protocol_name, smartset_id, date_trunc('month', order_date)::DATE AS month_start,
           count(DISTINCT pat_enc_csn_id) AS encounters
    FROM order_activations
    WHERE protocol_name IS NOT NULL AND smartset_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL HAVING encounters > 0
)
SELECT *, encounters / sum(encounters) OVER (PARTITION BY protocol_name, month_start) AS share,
       date_diff('month', min(month_start) OVER (PARTITION BY protocol_name, smartset_id),
                 month_start)::INT AS version_age_months
FROM used
