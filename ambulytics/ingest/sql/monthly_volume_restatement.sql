SELECT if(lower(rtrim(t.dept_specialty_name, ' ')) = 'null', NULL, t.dept_specialty_name)
           AS dept_specialty_name,
       date_trunc('month', appt_time)::DATE AS month_start,
       count(*) FILTER (NOT is_after) AS visits_before, count(*) FILTER (is_after) AS visits_after,
       visits_after - visits_before AS difference
FROM (SELECT false AS is_after, * FROM appointment_raw
      UNION ALL SELECT true, * FROM {{loaded_landing}}) t
WHERE lower(rtrim(csn, ' ')) <> 'null' AND lower(rtrim(appt_status, ' ')) = 'completed'
GROUP BY 1, 2
