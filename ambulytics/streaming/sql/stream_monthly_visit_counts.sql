SELECT dept_specialty_name, fiscal_year, month_start, count(*) AS appointments,
       count(csn) FILTER (lower(rtrim(appt_status, ' ')) = 'completed') AS visits,
       (sum(visits) OVER (PARTITION BY dept_specialty_name, fiscal_year
                          ORDER BY month_start NULLS FIRST))::BIGINT AS visits_ytd
FROM appointment GROUP BY 1, 2, 3
