SELECT dept_specialty_name, fiscal_year_target,
       coalesce(sum(visits) FILTER (closed), 0)::BIGINT AS visits_to_date,
       coalesce(sum(target_average_monthly_volume) FILTER (closed), 0)::DECIMAL(18, 6)
           AS target_to_date,
       visits_to_date / nullif(target_to_date, 0)::DOUBLE AS attainment,
       visits_to_date * sum(target_weighted_average)::DOUBLE
           / nullif(sum(target_weighted_average) FILTER (closed), 0) AS projected_visits
FROM (SELECT *, month_start < DATE '2025-02-01' AS closed FROM {{kpi_current}})
WHERE dept_specialty_name IS NOT NULL AND month_start IS NOT NULL
GROUP BY 1, 2
