WITH months AS (
  SELECT dept_specialty_name, fiscal_year, month_start, sum(visits) AS visits
  FROM $db.monthly_visits
  WHERE years_ago BETWEEN 1 AND $history_years AND visits IS NOT NULL
  GROUP BY ALL),
totals AS (
  SELECT *,
         sum(visits) OVER (PARTITION BY dept_specialty_name, month_start) AS monthly,
         sum(visits) OVER (PARTITION BY dept_specialty_name, fiscal_year) AS yearly,
         year(month_start) * 10000 + month(month_start) * 100 + day(month_start) AS stamp
  FROM months),
compared AS (
  SELECT *,
         CASE WHEN dept_specialty_name IS NOT NULL AND stamp IS NOT NULL THEN max(monthly) OVER (
           PARTITION BY dept_specialty_name ORDER BY stamp
           RANGE BETWEEN 10000 PRECEDING AND 10000 PRECEDING) END AS monthly_before,
         CASE WHEN dept_specialty_name IS NOT NULL THEN last(yearly) OVER (
           PARTITION BY dept_specialty_name ORDER BY fiscal_year
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS yearly_before
  FROM totals)
SELECT monthly AS specialty_monthly_total,
       monthly_before AS previous_year_monthly_total,
       try_cast($db.ratio(monthly - monthly_before, monthly_before) AS DECIMAL(6, 4))
         AS fiscal_period_variance,
       yearly AS specialty_fy_total,
       try_cast($db.ratio(yearly, 12) AS DECIMAL(18, 6)) AS avg_monthly_volume,
       try_cast($db.ratio(yearly - yearly_before, yearly_before) AS DECIMAL(6, 4))
         AS fiscal_year_variance,
       try_cast($db.ratio(monthly, yearly) AS DECIMAL(6, 4)) AS annualized_weighted_avg,
       fiscal_year, month_start, dept_specialty_name
FROM compared
