WITH waits AS (
    SELECT provider_specialty, month_start, CASE
        WHEN appt_made_date <= appt_date AND appt_made_date IN (SELECT calendar_date FROM dim_date)
        THEN (SELECT count(*) FROM dim_date
              WHERE isbusinessday AND calendar_date >= appt_made_date AND calendar_date < appt_date)
        END AS wait
    FROM {{eligible_encounters}} WHERE patient_status = 'new_patient'
)
SELECT provider_specialty, month_start, count(*) AS new_patients, count(wait) AS measured,
       count(*) FILTER (wait <= 10) AS within_ten, avg(wait) AS mean_wait,
       median(wait) AS median_wait
FROM waits GROUP BY ALL
