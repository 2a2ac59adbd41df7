WITH encounters AS (
    SELECT csn, unnest(max((appt_date IS NOT NULL, appt_date, appt_time IS NOT NULL, appt_time,
        appt_status IS NOT NULL, appt_status, mrn IS NOT NULL, mrn, visit_prov_id IS NOT NULL,
        visit_prov_id, department_name IS NOT NULL, department_name,
        struct_pack(appt_date, appt_status, mrn, visit_prov_id, department_name)))[13])
    FROM appointment WHERE csn IS NOT NULL GROUP BY 1
    UNION ALL BY NAME
    SELECT NULL AS csn
), patients AS (SELECT mrn, min(birth_date) AS birth_date FROM patient GROUP BY 1),
activities AS (
    SELECT DISTINCT ON (department_name) department_name, activity_name FROM appointment
    WHERE activity_name IS NOT NULL GROUP BY ALL ORDER BY department_name, count(*) DESC, activity_name
), subdivisions AS (
    SELECT DISTINCT ON (department_name) department_name, subdivision_name FROM appointment
    WHERE subdivision_name IS NOT NULL GROUP BY ALL ORDER BY department_name, count(*) DESC, subdivision_name
), billed AS (
    SELECT csn, sum(amount) AS total
    FROM (SELECT DISTINCT * FROM charges) LEFT JOIN encounters ON csn = pat_enc_csn_id GROUP BY 1
), ordered AS (
    SELECT csn, count(*) AS total FROM order_activations LEFT JOIN encounters ON csn = pat_enc_csn_id GROUP BY 1
)
SELECT e.csn, appt_status, p.mrn, birth_date, prov_id, provider_name, department_name, activity_name,
       subdivision_name, calendar_date, fiscal_year,
       coalesce(billed.total, 0)::DECIMAL(22, 2) AS net_charges, coalesce(ordered.total, 0) AS order_count
FROM encounters e
LEFT JOIN patients p ON p.mrn = e.mrn
LEFT JOIN dim_provider ON prov_id = visit_prov_id
LEFT JOIN activities USING (department_name)
LEFT JOIN subdivisions USING (department_name)
LEFT JOIN dim_date ON calendar_date = appt_date
LEFT JOIN billed ON billed.csn IS NOT DISTINCT FROM e.csn
LEFT JOIN ordered ON ordered.csn IS NOT DISTINCT FROM e.csn
