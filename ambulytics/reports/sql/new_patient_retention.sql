WITH encounters AS (FROM {{eligible_encounters}} WHERE mrn IS NOT NULL),
starts AS (
    SELECT mrn, min(appt_date) AS started, date_trunc('month', started)::DATE AS cohort_month
    FROM encounters WHERE patient_status = 'new_patient' GROUP BY 1
), came_back AS (
    SELECT DISTINCT mrn, date_diff('month', started, appt_date) AS after_months
    FROM encounters JOIN starts USING (mrn)
    WHERE patient_status = 'follow_up' AND appt_date > started
)
SELECT cohort_month, months_since, count(DISTINCT mrn) AS cohort_size,
       count(DISTINCT mrn) FILTER (after_months = months_since) AS returned,
       count(DISTINCT mrn) FILTER (after_months <= months_since) AS ever_returned,
       ever_returned / cohort_size AS retention
FROM (SELECT *, unnest(range(date_diff('month', started, DATE '2025-03-01')))::INT AS months_since
      FROM starts)
LEFT JOIN came_back USING (mrn)
GROUP BY 1, 2
