WITH months AS (
    SELECT DISTINCT date_trunc('month', calendar_date)::DATE AS m
    FROM dim_date WHERE calendar_date < DATE '2025-03-01'
), ages AS (
    SELECT dept_specialty_name, m, mrn, date_diff('month', appt_date, m) AS age
    FROM {{completed_visits}}, months
    WHERE mrn IS NOT NULL AND dept_specialty_name IS NOT NULL AND age BETWEEN 0 AND 36
), states AS (
    SELECT dept_specialty_name, m, mrn,
           min(age) = 0 AS seen, min(age) <= 35 AS active, max(age) >= 1 AS was_active
    FROM ages GROUP BY 1, 2, 3
)
SELECT dept_specialty_name, m AS month_start, count(*) FILTER (seen) AS seen_patients,
       count(*) FILTER (active) AS active_patients,
       count(*) FILTER (active AND NOT was_active) AS joined,
       count(*) FILTER (was_active AND NOT active) AS lapsed
FROM states GROUP BY ALL
