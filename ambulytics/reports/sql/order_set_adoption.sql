WITH providers AS (
    SELECT dept_specialty_name, visit_prov_id, fiscal_year, count(DISTINCT csn) AS encounters,
           count(DISTINCT csn) FILTER (csn IN (SELECT pat_enc_csn_id FROM order_activations))
               AS with_order_set
    FROM {{completed_visits}}
    WHERE dept_specialty_name IS NOT NULL AND visit_prov_id IS NOT NULL AND fiscal_year IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, with_order_set / encounters AS adoption,
       (SELECT sum(with_order_set) / sum(encounters) FROM providers o
        WHERE o.dept_specialty_name = p.dept_specialty_name AND o.fiscal_year = p.fiscal_year
          AND o.visit_prov_id <> p.visit_prov_id) AS peer_adoption
FROM providers p
