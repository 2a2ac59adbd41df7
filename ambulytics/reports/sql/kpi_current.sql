WITH history AS {{kpi_history}},
targets AS (
    SELECT (month_start + INTERVAL 1 YEAR)::DATE AS month_start, dept_specialty_name,
        ((SELECT ((2000000 * sum(annualized_weighted_avg))::BIGINT + count(annualized_weighted_avg))
                 // (2 * count(annualized_weighted_avg))
          FROM history o
          WHERE o.dept_specialty_name IS NOT DISTINCT FROM h.dept_specialty_name
            AND month(o.month_start) IS NOT DISTINCT FROM month(h.month_start)
         ) * 0.000001)::DECIMAL(18, 6) AS target_weighted_average,
        ((SELECT max(specialty_fy_total) FROM history o
          WHERE o.dept_specialty_name = h.dept_specialty_name
         ) * 1.05)::DECIMAL(18, 2) AS fiscal_year_target
    FROM history h
    WHERE fiscal_year = (SELECT max(fiscal_year) FROM history)
), months AS (
    SELECT dept_specialty_name, month_start, fiscal_year,
           month(fiscal_yearmonth)::INT AS fiscal_period, count(csn) AS visits
    FROM appointment
    WHERE lower(rtrim(appt_status, ' ')) = 'completed'
      AND fiscal_year = (SELECT max(fiscal_year) FROM appointment)
    GROUP BY ALL
), actuals AS (
    SELECT *, (sum(visits) OVER w)::BIGINT AS visits_ytd, count(*) OVER w AS months_so_far
    FROM months
    WINDOW w AS (PARTITION BY dept_specialty_name
                 ORDER BY month_start NULLS FIRST, fiscal_period NULLS FIRST)
)
SELECT targets.*,
       round(target_weighted_average::DECIMAL(24, 6) * fiscal_year_target, 6)::DECIMAL(18, 6)
           AS target_average_monthly_volume,
       fiscal_year, fiscal_period, visits, visits_ytd, months_so_far,
       ((2000000 * visits_ytd + months_so_far) // (2 * months_so_far) * 0.000001)::DECIMAL(18, 6)
           AS annual_volume_projection
FROM targets LEFT JOIN actuals USING (dept_specialty_name, month_start)
