SELECT *, max(fiscal_year) OVER () - fiscal_year AS years_ago
FROM (
  SELECT month_start, dept_specialty_name, fiscal_year, month(fiscal_yearmonth) AS fiscal_period,
         sum(CASE WHEN $completed THEN bigint(csn IS NOT NULL) END) AS visits
  FROM $db.appointment
  -- The scan waits for this bound, and then skips the partitions and row groups of older years.
  WHERE fiscal_year >= (SELECT max(fiscal_year) - $history_years FROM $db.appointment)
  GROUP BY ALL)
