SELECT mrn, min(appt_date) FILTER (qualifies) AS earliest_no_pcp_appt_date,
       max(appt_date) FILTER (qualifies) AS latest_no_pcp_appt_date,
       max(appt_date) FILTER (with_pcp) AS last_pcp_appt_date
FROM (SELECT *, seen_without_pcp AND appt_date >= DATE '2022-02-01' AS qualifies
      FROM {{flagged_appointments}} WHERE mrn IS NOT NULL)
GROUP BY 1
HAVING bool_or(qualifies) AND coalesce(last_pcp_appt_date <= latest_no_pcp_appt_date, true)
