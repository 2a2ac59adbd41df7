WITH owned(table_name, mrn, activity) AS (
    SELECT 'patient', mrn, NULL::DATE FROM patient
    UNION ALL SELECT 'appointment', mrn, appt_date FROM appointment
    UNION ALL SELECT 'charges', (SELECT min(mrn) FROM patient WHERE pat_id = c.pat_id),
                     greatest(orig_service_date, post_date) FROM charges c
    UNION ALL SELECT 'order_activations', mrn, order_date FROM order_activations
    UNION ALL SELECT 'pcp_snapshot', pat_mrn_id, NULL FROM pcp_snapshot
    UNION ALL SELECT 'nurse_only', mrn, NULL FROM nurse_only
), people AS (
    SELECT * FROM owned LEFT JOIN {{patient_merge_groups}} USING (mrn)
), inactive AS (
    SELECT surviving_mrn, max(activity) AS last_activity FROM people
    GROUP BY 1 HAVING last_activity < DATE '2021-01-01'
), counted AS (
    SELECT table_name, inactive.surviving_mrn, last_activity, 1 AS n
    FROM people LEFT JOIN inactive USING (surviving_mrn)
    UNION ALL
    SELECT unnest(['patient', 'appointment', 'charges', 'order_activations', 'pcp_snapshot', 'nurse_only']),
           NULL, NULL, 0
)
SELECT table_name, surviving_mrn, last_activity, sum(n)::BIGINT AS row_count FROM counted GROUP BY ALL
