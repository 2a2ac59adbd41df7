WITH RECURSIVE teams AS (
    SELECT prov_id, prov_id AS member FROM dim_provider
    UNION
    SELECT t.prov_id, p.prov_id FROM teams t JOIN dim_provider p ON p.supervisor_prov_id = t.member
)
SELECT prov_id, fiscal_year, count(*) FILTER (member = prov_id) AS own_visits,
       count(*) AS team_visits, count(DISTINCT member) AS active_members
FROM teams JOIN {{completed_visits}} ON visit_prov_id = member
WHERE fiscal_year IS NOT NULL GROUP BY 1, 2
