WITH reports AS (
    SELECT pat_mrn_id, pcp_report_date,
           CASE WHEN rtrim(cur_pcp_prov_id, ' ') NOT IN ('44444', '55555', '88888', '80355555')
                THEN rtrim(cur_pcp_prov_id, ' ') END AS snapshot_pcp
    FROM pcp_snapshot WHERE pat_mrn_id IS NOT NULL AND pcp_report_date IS NOT NULL
)
SELECT *, CASE WHEN appt_date IS NULL THEN 'no_appointment'
               WHEN snapshot_pcp IS NOT DISTINCT FROM appointment_pcp THEN 'agree'
               WHEN appointment_pcp IS NULL THEN 'snapshot_only'
               WHEN snapshot_pcp IS NULL THEN 'appointment_only'
               ELSE 'conflict' END AS verdict
FROM reports LEFT JOIN LATERAL (
    SELECT appt_date, pcp AS appointment_pcp FROM {{flagged_appointments}}
    WHERE mrn = pat_mrn_id AND appt_date <= pcp_report_date
    ORDER BY appt_date DESC, appt_time DESC, pcp DESC LIMIT 1) ON true
