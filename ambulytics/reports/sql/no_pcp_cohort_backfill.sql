WITH flagged AS (FROM {{flagged_appointments}} WHERE mrn IN (SELECT mrn FROM patient)),
days AS (
    SELECT m::DATE AS as_of
    FROM generate_series(DATE '2023-01-01', DATE '2025-02-01', INTERVAL 1 MONTH) t(m)
), cohorts AS (
    SELECT as_of, mrn, max(appt_date) AS last_gap
    FROM days JOIN flagged ON appt_date < as_of AND appt_date >= as_of - INTERVAL 3 YEAR
    WHERE seen_without_pcp GROUP BY ALL
), checked AS (
    SELECT *, EXISTS (FROM flagged f WHERE f.mrn = c.mrn AND with_pcp
                                       AND appt_date > last_gap AND appt_date < as_of) AS gained
    FROM cohorts c
)
SELECT as_of, count(mrn) AS cohort_patients, count(*) FILTER (gained) AS gained_pcp,
       count(*) FILTER (NOT gained) AS still_without
FROM days LEFT JOIN checked USING (as_of) GROUP BY 1
