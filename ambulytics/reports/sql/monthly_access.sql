SELECT year_month, min(month_start) AS month_end,
       nullif(count(*) FILTER (is_new AND appt_tat = '10 or less'), 0) AS ten_or_less,
       nullif(count(*) FILTER (is_new AND appt_tat = 'over 10'), 0) AS over_ten,
       ten_or_less + over_ten AS new_pt_total,
       ((2000 * ten_or_less + new_pt_total) // (2 * new_pt_total) * 0.001)::DECIMAL(5, 3)
           AS new_pt_within_ten,
       count(*) FILTER (is_new) AS new_patient,
       nullif(count(*) FILTER (NOT is_new), 0) AS follow_up,
       new_patient + follow_up AS pt_total,
       ((2000 * new_patient + pt_total) // (2 * pt_total) * 0.001)::DECIMAL(5, 3) AS new_pt_ratio,
       median(wait) FILTER (is_new) AS median_new_pt_days_to_appt
FROM (SELECT *, patient_status = 'new_patient' AS is_new FROM {{eligible_encounters}})
LEFT JOIN {{lead_days}} USING (days_to_appt)
GROUP BY year_month HAVING bool_or(is_new)
