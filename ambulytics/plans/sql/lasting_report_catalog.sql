WITH facts AS (
    SELECT month_start, specialty_monthly_total AS visits FROM {{kpi_history}}
    UNION ALL BY NAME
    SELECT month_start, visits, target_average_monthly_volume FROM {{kpi_current}}
    UNION ALL BY NAME
    SELECT month_start, if(patient_status = 'new_patient', (
        SELECT sum(isbusinessday::INT) FROM dim_date
        WHERE calendar_date >= appt_made_date AND calendar_date < appt_date), NULL) AS wait
    FROM {{eligible_encounters}}
    UNION ALL BY NAME
    SELECT date_trunc('month', calendar_date)::DATE AS month_start, mrn FROM {{no_pcp_daily}}
)
SELECT month_start, sum(visits)::BIGINT AS visits,
       sum(target_average_monthly_volume)::DECIMAL(28, 6) AS target_visits, new_pt_within_ten,
       avg(wait) AS mean_business_wait, count(DISTINCT mrn) AS patients_without_pcp
FROM facts LEFT JOIN {{monthly_access}} ON month_end = month_start
WHERE month_start IS NOT NULL GROUP BY ALL
