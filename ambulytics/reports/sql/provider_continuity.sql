SELECT mrn, calendar_year, sum(n)::BIGINT AS visits, count(*) AS providers,
       first(provider ORDER BY n DESC, provider) AS usual_prov_id, max(n) / visits AS usual_share,
       (sum(n * n) - visits) / nullif(visits * (visits - 1), 0) AS continuity_index
FROM (SELECT mrn, year(appt_date)::INT AS calendar_year, rtrim(visit_prov_id, ' ') AS provider,
             count(*) AS n
      FROM {{completed_visits}}
      WHERE mrn IS NOT NULL AND calendar_year > 2020 AND length(provider) < 7 GROUP BY ALL)
GROUP BY 1, 2
