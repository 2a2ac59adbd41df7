WITH shares AS (
    SELECT department_name AS d, fiscal_year AS y, fin_class_name AS c, count(*) AS n,
           n / sum(n) OVER (PARTITION BY d, y) AS share
    FROM {{completed_visits}} WHERE d IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2, 3
), grid AS (
    SELECT DISTINCT a.d, a.y, b.c FROM shares a JOIN shares b ON a.d = b.d AND a.y - b.y IN (0, 1)
)
SELECT g.d AS department_name, g.y AS fiscal_year, g.c AS fin_class_name,
       coalesce(a.n, 0) AS visits, coalesce(a.share, 0) AS share,
       CASE WHEN EXISTS (FROM shares o WHERE o.d = g.d AND o.y = g.y - 1)
            THEN coalesce(b.share, 0) END AS previous_share
FROM grid g
LEFT JOIN shares a ON a.d = g.d AND a.y = g.y AND a.c IS NOT DISTINCT FROM g.c
LEFT JOIN shares b ON b.d = g.d AND b.y = g.y - 1 AND b.c IS NOT DISTINCT FROM g.c
