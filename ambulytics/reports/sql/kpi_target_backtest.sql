WITH months AS (
    SELECT dept_specialty_name AS s, fiscal_year AS y, month(month_start) AS m, count(*) AS n
    FROM {{completed_visits}}
    WHERE s IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL
    GROUP BY ALL
), years AS (
    SELECT s, y, sum(n)::BIGINT AS total FROM months GROUP BY ALL
), tested AS (
    SELECT t.s, t.y, t.total, count(*)::INT AS base_years, max(b.total)::DOUBLE * 1.05 AS target
    FROM years t JOIN years b ON b.s = t.s AND t.y - b.y BETWEEN 1 AND 3
    WHERE t.y < (SELECT max(fiscal_year) FROM appointment)
    GROUP BY ALL
), cells AS (
    SELECT t.*,
        (SELECT avg(b.n / years.total) FROM months b JOIN years USING (s, y)
         WHERE b.s = t.s AND b.m = r.m AND t.y - b.y BETWEEN 1 AND 3) AS weight,
        (SELECT n FROM months a WHERE a.s = t.s AND a.y = t.y AND a.m = r.m) AS seen
    FROM tested t, range(1, 13) r(m)
)
SELECT s AS dept_specialty_name, y AS fiscal_year, base_years, target, total AS actual,
       sum(abs(coalesce(weight, 0) * target - coalesce(seen, 0))) / total AS monthly_error
FROM cells GROUP BY s, y, base_years, target, total
