SELECT 'kpi_history' AS report_name, count(*) AS row_count, 10 AS column_count FROM {{kpi_history}}
UNION ALL SELECT 'kpi_current', count(*), 11 FROM {{kpi_current}}
UNION ALL SELECT 'eligible_encounters', count(*), 18 FROM {{eligible_encounters}}
UNION ALL SELECT 'monthly_access', count(*), 11 FROM {{monthly_access}}
UNION ALL SELECT 'order_set_activations', count(*), 17 FROM {{order_set_activations}}
UNION ALL SELECT 'no_pcp_patients', count(*), 8 FROM {{no_pcp_patients}}
UNION ALL SELECT 'no_pcp_daily', count(*), 2 FROM {{no_pcp_daily}}
UNION ALL SELECT 'visits_by_year', count(*), 5 FROM {{visits_by_year}}
