WITH waiting AS (
    SELECT mrn, latest_no_pcp_appt_date, only_nurse_encs, max(current_pt_age) AS current_pt_age,
           (DATE '2025-02-10' - min(earliest_no_pcp_appt_date))::INT AS days_without_pcp
    FROM {{no_pcp_patients}}
    GROUP BY 1, 2, 3 HAVING count(*) FILTER (pcp_update_date <= DATE '2025-02-10') = 0
), upcoming AS (
    SELECT DISTINCT ON (mrn) mrn, appt_time AS next_appt_time, department_name AS next_department
    FROM appointment
    WHERE lower(rtrim(appt_status, ' ')) = 'scheduled' AND appt_time >= DATE '2025-02-10'
    ORDER BY appt_time, department_name NULLS FIRST
)
SELECT * FROM waiting LEFT JOIN upcoming USING (mrn)
