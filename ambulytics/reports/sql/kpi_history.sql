-- Ratios are rounded in whole numbers, because DuckDB divides decimals as doubles.
WITH taken AS (
    SELECT dept_specialty_name AS s, fiscal_year AS y, month_start AS m, count(csn) AS n
    FROM appointment
    WHERE lower(rtrim(appt_status, ' ')) = 'completed'
      AND (SELECT max(fiscal_year) FROM appointment) - fiscal_year BETWEEN 1 AND 3
    GROUP BY ALL
), totals AS (
    SELECT s, y, m,
        (SELECT sum(n) FROM taken o
         WHERE o.s IS NOT DISTINCT FROM t.s AND o.m IS NOT DISTINCT FROM t.m) AS monthly,
        (SELECT sum(n) FROM taken o WHERE o.s IS NOT DISTINCT FROM t.s AND o.y = t.y) AS yearly,
        (SELECT sum(n) FROM taken o WHERE o.s = t.s AND o.m = t.m - INTERVAL 1 YEAR) AS old_month,
        (SELECT sum(n) FROM taken o WHERE o.s = t.s AND o.y < t.y
         GROUP BY o.y ORDER BY o.y DESC LIMIT 1) AS old_year
    FROM taken t
)
SELECT monthly::BIGINT AS specialty_monthly_total,
       old_month::BIGINT AS previous_year_monthly_total,
       try_cast((sign(monthly - old_month)
           * ((20000 * abs(monthly - old_month) + old_month) // nullif(2 * old_month, 0)))::BIGINT
           * 0.0001 AS DECIMAL(6, 4)) AS fiscal_period_variance,
       yearly::BIGINT AS specialty_fy_total,
       (((2000000 * yearly + 12) // 24)::BIGINT * 0.000001)::DECIMAL(18, 6) AS avg_monthly_volume,
       try_cast((sign(yearly - old_year)
           * ((20000 * abs(yearly - old_year) + old_year) // nullif(2 * old_year, 0)))::BIGINT
           * 0.0001 AS DECIMAL(6, 4)) AS fiscal_year_variance,
       try_cast(((20000 * monthly + yearly) // nullif(2 * yearly, 0))::BIGINT
           * 0.0001 AS DECIMAL(6, 4)) AS annualized_weighted_avg,
       y AS fiscal_year, m AS month_start, s AS dept_specialty_name
FROM totals
