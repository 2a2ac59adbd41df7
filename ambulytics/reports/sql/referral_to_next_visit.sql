SELECT *, (visit_date - order_date)::INT AS days_to_visit,
       CASE WHEN visit_date IS NOT NULL THEN 'seen'
            WHEN order_date + 180 >= DATE '2025-02-10' THEN 'waiting' ELSE 'lapsed' END AS outcome
FROM (SELECT DISTINCT mrn, order_date, order_description FROM order_activations
      WHERE lower(rtrim(order_type, ' ')) = 'referral'
        AND mrn IS NOT NULL AND order_date IS NOT NULL) r
LEFT JOIN LATERAL (
    SELECT appt_date AS visit_date, dept_specialty_name AS visit_specialty
    FROM {{flagged_appointments}} a
    WHERE a.mrn = r.mrn AND status = 'completed' AND NOT in_primary_care
      AND appt_date BETWEEN order_date + 1 AND order_date + 180
    ORDER BY 1, 2 LIMIT 1) ON true
