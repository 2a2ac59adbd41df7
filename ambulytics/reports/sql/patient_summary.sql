WITH people AS (
    SELECT mrn, min(birth_date) AS birth_date FROM patient WHERE mrn IS NOT NULL GROUP BY 1
), seen AS (
    SELECT mrn, birth_date, count(csn) AS visits, min(appt_date) AS first_visit,
           max(appt_date) AS last_visit, count(DISTINCT dept_specialty_name) AS specialties
    FROM people LEFT JOIN {{completed_visits}} USING (mrn) GROUP BY 1, 2
)
SELECT *,
    (SELECT count(*) FROM appointment a
     WHERE a.mrn = s.mrn AND lower(rtrim(appt_status, ' ')) = 'no show') AS no_shows,
    (SELECT count(*) FROM order_activations o WHERE o.mrn = s.mrn) AS order_count,
    (SELECT coalesce(sum(amount), 0)
     FROM (SELECT DISTINCT * FROM charges)
     JOIN (SELECT DISTINCT mrn, pat_id FROM patient) p USING (pat_id)
     WHERE p.mrn = s.mrn)::DECIMAL(22, 2) AS net_charges,
    EXISTS (FROM pcp_snapshot
            WHERE pat_mrn_id = s.mrn AND lower(rtrim(pcp_status, ' ')) = 'has pcp') AS has_pcp,
    EXISTS (FROM nurse_only n WHERE n.mrn = s.mrn) AS is_nurse_only
FROM seen s
