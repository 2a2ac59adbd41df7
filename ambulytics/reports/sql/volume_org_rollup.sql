WITH units AS (
    SELECT fiscal_year,
           (3 - bit_count(grouping(subdivision_name, activity_name, department_name)))::INT
               AS org_level,
           subdivision_name, activity_name, department_name,
           count(*) AS visits, count(DISTINCT mrn) AS patients
    FROM {{completed_visits}}
    GROUP BY fiscal_year, ROLLUP (subdivision_name, activity_name, department_name)
)
SELECT u.*, u.visits / p.visits AS share_of_parent
FROM units u LEFT JOIN units p
  ON p.fiscal_year IS NOT DISTINCT FROM u.fiscal_year AND p.org_level = u.org_level - 1
 AND (p.org_level < 1 OR p.subdivision_name IS NOT DISTINCT FROM u.subdivision_name)
 AND (p.org_level < 2 OR p.activity_name IS NOT DISTINCT FROM u.activity_name)
