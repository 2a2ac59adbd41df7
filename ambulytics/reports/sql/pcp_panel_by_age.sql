WITH latest AS (
    FROM pcp_snapshot WHERE pat_mrn_id IS NOT NULL AND pcp_report_date <= DATE '2025-02-10'
    QUALIFY pcp_report_date = max(pcp_report_date) OVER (PARTITION BY pat_mrn_id)
), members AS (
    SELECT *, (SELECT min(birth_date) FROM patient WHERE mrn = pat_mrn_id) AS born,
           EXISTS (FROM appointment
                   WHERE mrn = pat_mrn_id AND visit_prov_id = prov_id
                     AND lower(rtrim(appt_status, ' ')) = 'completed'
                     AND appt_date BETWEEN DATE '2024-02-11' AND DATE '2025-02-10') AS seen
    FROM (SELECT pat_mrn_id, min(cur_pcp_prov_id) AS prov_id FROM latest
          WHERE lower(rtrim(pcp_status, ' ')) = 'has pcp' AND cur_pcp_prov_id IS NOT NULL
          GROUP BY 1)
)
SELECT prov_id, provider_name, count(*) AS panel_size,
       count(*) FILTER (age BETWEEN 0 AND 17) AS children,
       count(*) FILTER (age BETWEEN 18 AND 64) AS adults, count(*) FILTER (age >= 65) AS seniors,
       panel_size - children - adults - seniors AS age_unknown,
       count(*) FILTER (seen) AS seen_last_year
FROM (SELECT *, 2025 - year(born) - (strftime(born, '%m%d') > '0210')::INT AS age FROM members)
LEFT JOIN dim_provider USING (prov_id) GROUP BY 1, 2
