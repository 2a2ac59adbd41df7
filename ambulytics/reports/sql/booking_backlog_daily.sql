SELECT dept_specialty_name, calendar_date, count(*) AS open_bookings,
       avg(calendar_date - appt_made_date) AS mean_days_waited,
       count(*) FILTER (calendar_date - appt_made_date > 10) AS waiting_over_ten
FROM appointment JOIN dim_date
  ON calendar_date >= appt_made_date AND calendar_date < least(appt_date, appt_canc_dttm::DATE)
WHERE calendar_date <= DATE '2025-02-10' AND appt_date IN (SELECT calendar_date FROM dim_date)
GROUP BY 1, 2
