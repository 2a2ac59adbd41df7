SELECT calendar_date, mrn
FROM {{no_pcp_patients}} LEFT JOIN dim_date
  ON calendar_date BETWEEN earliest_no_pcp_appt_date AND least(pcp_update_date, DATE '2025-02-10')
