SELECT auth_prov_id, protocol_name, fiscal_year, fiscal_period, provider_name, provider_specialty,
       (SELECT min(month_start) FROM dim_date d WHERE d.fiscal_year = a.fiscal_year
           AND month(d.fiscal_yearmonth) = a.fiscal_period) AS month_start,
       count(*) AS activations, count(DISTINCT mrn) AS patients,
       sum(COLUMNS('^(back_office_lab|imaging|lab|medications|micro|procedures|referral)$'))::BIGINT
           AS '\1'
FROM {{order_set_activations}} a LEFT JOIN dim_provider ON prov_id = auth_prov_id
GROUP BY 1, 2, 3, 4, 5, 6
