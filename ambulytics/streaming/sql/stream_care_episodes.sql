WITH marked AS (
    SELECT mrn, dept_specialty_name, appt_date,
           appt_date - lag(appt_date)
               OVER (PARTITION BY mrn, dept_specialty_name ORDER BY appt_date) AS gap
    FROM {{completed_visits}}
    WHERE mrn IS NOT NULL AND dept_specialty_name IS NOT NULL AND appt_date IS NOT NULL
)
SELECT mrn, dept_specialty_name, min(appt_date) AS episode_start, max(appt_date) AS episode_end,
       count(*) AS visits
FROM (SELECT *, count(*) FILTER (gap > 30)
          OVER (PARTITION BY mrn, dept_specialty_name ORDER BY appt_date) AS episode
      FROM marked)
GROUP BY mrn, dept_specialty_name, episode
