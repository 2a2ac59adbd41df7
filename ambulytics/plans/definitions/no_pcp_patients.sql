WITH cohort AS (
  SELECT mrn, min(appt_date) AS earliest_no_pcp_appt_date, max(appt_date) AS latest_no_pcp_appt_date
  FROM $db.appointment
  WHERE appt_date >= $lookback_start AND $completed
    AND lower(rtrim(dept_specialty_name)) IN ($primary_care)
    AND (pcp_prov_id IS NULL OR rtrim(pcp_prov_id) IN ($pcp_placeholders))
  GROUP BY ALL),
-- One row per patient and day, so that no patient is longer than the calendar in the join.
days_with_pcp AS (
  SELECT mrn, appt_date, min(struct(appt_time, csn, appt_date, pcp_prov_id, pcp_name)) AS booking
  FROM $db.appointment
  WHERE appt_date > $lookback_start AND rtrim(pcp_prov_id) NOT IN ($pcp_placeholders)
  GROUP BY ALL),
changed AS (
  SELECT c.*, min(booking) AS gained
  FROM cohort c LEFT JOIN days_with_pcp d ON d.mrn = c.mrn AND appt_date > latest_no_pcp_appt_date
  GROUP BY ALL),
reported AS (SELECT * FROM $db.pcp_snapshot WHERE lower(rtrim(pcp_status)) = 'has pcp')
SELECT c.mrn, earliest_no_pcp_appt_date, latest_no_pcp_appt_date,
       if(n.mrn IS NULL, 'No', 'Yes') AS only_nurse_encs,
       coalesce(cur_pcp_prov_id, gained.pcp_prov_id) AS pcp_prov_id,
       coalesce(r.pcp_name, gained.pcp_name) AS pcp_name,
       coalesce(gained.appt_date, pcp_report_date) AS pcp_update_date,
       year($today) - year(birth_date)
         - int(month($today) * 100 + day($today) < month(birth_date) * 100 + day(birth_date))
         AS current_pt_age
FROM changed c
JOIN $db.patient p ON p.mrn = c.mrn
LEFT JOIN reported r ON pat_mrn_id = c.mrn
LEFT JOIN $db.nurse_only n ON n.mrn = c.mrn
