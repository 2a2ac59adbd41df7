WITH lines AS (
    SELECT *, (SELECT min(visit_prov_id) FROM appointment WHERE csn = pat_enc_csn_id) AS prov_id
    FROM (SELECT DISTINCT * FROM charges) JOIN dim_date ON calendar_date = orig_service_date
)
SELECT prov_id, fiscal_year, month_start, provider_name, count(*) AS charge_lines,
       count(*) FILTER (amount < 0) AS reversals, count(DISTINCT pat_enc_csn_id) AS encounters,
       sum(coalesce(amount, 0))::DECIMAL(22, 2) AS net_amount,
       (sum(net_amount) OVER (PARTITION BY prov_id, fiscal_year ORDER BY month_start)
       )::DECIMAL(22, 2) AS net_amount_ytd
FROM lines LEFT JOIN dim_provider USING (prov_id) GROUP BY 1, 2, 3, 4
