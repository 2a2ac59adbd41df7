WITH taken AS (
    FROM {{flagged_appointments}}
    WHERE mrn IS NOT NULL AND dept_specialty_name IS NOT NULL AND appt_date IS NOT NULL
), missed AS (
    SELECT *, (SELECT min(appt_date) FROM taken k
               WHERE k.status = 'completed' AND k.mrn = m.mrn AND k.appt_date > m.appt_date
                 AND k.dept_specialty_name = m.dept_specialty_name) - appt_date AS delay
    FROM taken m WHERE status IN ('canceled', 'no show')
)
SELECT dept_specialty_name, month_start, replace(status, ' ', '_') AS missed_as, count(*) AS misses,
       count(delay) AS recovered, count(*) FILTER (delay <= 30) AS within_30,
       median(delay) AS median_delay
FROM missed GROUP BY ALL
