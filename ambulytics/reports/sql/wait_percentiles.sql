SELECT dept_specialty_name, prc_name, fiscal_year, count(*) AS visits, count(wait) AS measured,
       quantile_cont(wait, 0.25) AS p25, quantile_cont(wait, 0.5) AS p50,
       quantile_cont(wait, 0.75) AS p75, quantile_cont(wait, 0.9) AS p90, max(wait) AS longest
FROM {{completed_visits}} LEFT JOIN (FROM {{lead_days}} WHERE wait >= 0) USING (days_to_appt)
GROUP BY ALL
