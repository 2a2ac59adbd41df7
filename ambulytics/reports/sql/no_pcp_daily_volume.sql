SELECT calendar_date, count(mrn) AS roster_rows, count(DISTINCT mrn) AS patients,
       count(DISTINCT mrn) FILTER (only_nurse_encs = 'Yes') AS nurse_only_patients
FROM dim_date LEFT JOIN {{no_pcp_patients}}
  ON calendar_date BETWEEN earliest_no_pcp_appt_date AND least(pcp_update_date, DATE '2025-02-10')
WHERE calendar_date BETWEEN DATE '2022-02-01' AND DATE '2025-02-10'
GROUP BY 1
