WITH waits AS (
  SELECT year_month, month_start, patient_status = 'new_patient' AS is_new,
         appt_tat = 'over $target_days' AS is_over, $db.whole_number(days_to_appt) AS wait,
         count(*) AS encounters
  FROM $db.eligible_encounters
  GROUP BY ALL),
months AS (
  SELECT year_month, min(month_start) AS month_end,
         sum(encounters) FILTER (WHERE is_new AND NOT is_over) AS ten_or_less,
         sum(encounters) FILTER (WHERE is_new AND is_over) AS over_ten,
         sum(encounters) FILTER (WHERE is_new) AS new_patient,
         sum(encounters) FILTER (WHERE NOT is_new) AS follow_up,
         percentile(wait, 0.5, encounters) FILTER (WHERE is_new) AS median_new_pt_days_to_appt
  FROM waits
  GROUP BY year_month)
SELECT year_month, month_end,
       ten_or_less, over_ten, ten_or_less + over_ten AS new_pt_total,
       CAST($db.ratio(ten_or_less, ten_or_less + over_ten) AS DECIMAL(5, 3)) AS new_pt_within_ten,
       new_patient, follow_up, new_patient + follow_up AS pt_total,
       CAST($db.ratio(new_patient, new_patient + follow_up) AS DECIMAL(5, 3)) AS new_pt_ratio,
       median_new_pt_days_to_appt
FROM months
WHERE new_patient IS NOT NULL
