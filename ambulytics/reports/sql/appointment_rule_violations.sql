WITH counted AS (
    SELECT a.fiscal_year, count(*) AS appointments,
           count(*) FILTER (csn IS NULL) AS no_encounter_id,
           count(*) FILTER (mrn IS NULL) AS no_patient_id,
           count(*) FILTER (calendar_date IS NULL) AS off_calendar,
           count(calendar_date) FILTER (a.month_start IS DISTINCT FROM d.month_start
               OR a.fiscal_year IS DISTINCT FROM d.fiscal_year
               OR a.fiscal_yearmonth IS DISTINCT FROM d.fiscal_yearmonth) AS periods_disagree,
           count(*) FILTER (appt_time::DATE <> appt_date) AS time_on_other_day,
           count(*) FILTER (appt_made_date > appt_date) AS booked_after_visit,
           count(days_to_appt) - count(wait) AS lead_time_unreadable,
           count(*) FILTER (wait <> appt_date - appt_made_date) AS lead_time_disagrees,
           count(*) FILTER (status = 'scheduled' AND appt_date < DATE '2025-02-10')
               AS past_but_scheduled
    FROM {{flagged_appointments}} a
    LEFT JOIN dim_date d ON calendar_date = appt_date
    LEFT JOIN {{lead_days}} USING (days_to_appt)
    GROUP BY 1
)
SELECT *, violations / appointments AS violation_share
FROM counted UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (fiscal_year, appointments))))
