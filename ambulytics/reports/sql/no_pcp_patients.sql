WITH flagged AS {{flagged_appointments}},
cohort AS (
    SELECT mrn, min(appt_date) AS first_gap, max(appt_date) AS last_gap
    FROM flagged WHERE seen_without_pcp AND appt_date >= DATE '2022-02-01' GROUP BY 1
), gained AS (
    SELECT DISTINCT ON (mrn) mrn, appt_date, pcp_prov_id, pcp_name
    FROM flagged JOIN cohort USING (mrn) WHERE with_pcp AND appt_date > last_gap
    ORDER BY appt_time NULLS FIRST, csn NULLS FIRST, appt_date, pcp_prov_id, pcp_name NULLS FIRST
)
SELECT c.mrn, first_gap AS earliest_no_pcp_appt_date, last_gap AS latest_no_pcp_appt_date,
       if(n.mrn IS NULL, 'No', 'Yes') AS only_nurse_encs,
       coalesce(s.cur_pcp_prov_id, g.pcp_prov_id) AS pcp_prov_id,
       coalesce(s.pcp_name, g.pcp_name) AS pcp_name,
       coalesce(g.appt_date, s.pcp_report_date) AS pcp_update_date,
       (2025 - year(birth_date) - (strftime(birth_date, '%m%d') > '0210')::INT)::INT
           AS current_pt_age
FROM cohort c
JOIN patient p ON p.mrn = c.mrn
LEFT JOIN gained g ON g.mrn = c.mrn
LEFT JOIN nurse_only n ON n.mrn = c.mrn
LEFT JOIN pcp_snapshot s ON s.pat_mrn_id = c.mrn AND lower(rtrim(pcp_status, ' ')) = 'has pcp'
