WITH weighted AS (
  SELECT dept_specialty_name, add_months(month_start, 12) AS month_start,
         fiscal_year = max(fiscal_year) OVER () AS is_last_year,
         CAST(CASE WHEN dept_specialty_name IS NOT NULL THEN $target_growth
           * max(specialty_fy_total) OVER (PARTITION BY dept_specialty_name) END
           AS DECIMAL(18, 2)) AS target,
         CAST(avg(annualized_weighted_avg) OVER (
           PARTITION BY dept_specialty_name, month(month_start)) AS DECIMAL(18, 6)) AS weight
  FROM $db.kpi_history),
actuals AS (
  SELECT *, sum(visits) OVER so_far AS visits_ytd, count(*) OVER so_far AS months_so_far
  FROM $db.monthly_visits
  WHERE years_ago = 0 AND visits IS NOT NULL
  WINDOW so_far AS (PARTITION BY dept_specialty_name ORDER BY month_start, fiscal_period))
SELECT month_start, dept_specialty_name,
       weight AS target_weighted_average,
       target AS fiscal_year_target,
       CAST(weight * target AS DECIMAL(18, 6)) AS target_average_monthly_volume,
       fiscal_year, fiscal_period, visits, visits_ytd, months_so_far,
       try_cast($db.ratio(visits_ytd, months_so_far) AS DECIMAL(18, 6)) AS annual_volume_projection
FROM weighted LEFT JOIN actuals USING (month_start, dept_specialty_name)
WHERE is_last_year
