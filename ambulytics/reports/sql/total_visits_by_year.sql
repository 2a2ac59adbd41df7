SELECT mrn, max(n) FILTER (y = 2021) AS year_2021, max(n) FILTER (y = 2022) AS year_2022,
       max(n) FILTER (y = 2023) AS year_2023, max(n) FILTER (y = 2024) AS year_2024
FROM (SELECT mrn, year(appt_date) AS y, count(csn) AS n
      FROM {{flagged_appointments}}
      WHERE mrn IS NOT NULL AND y >= 2021 AND status = 'completed'
        AND length(rtrim(visit_prov_id, ' ')) < 7
      GROUP BY ALL)
GROUP BY 1
