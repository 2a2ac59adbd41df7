WITH seen AS (
    SELECT mrn, count(*) FILTER (length(rtrim(visit_prov_id, ' ')) >= 7) AS nurse_visits,
           count(*) - nurse_visits AS clinician_visits, max(appt_date) AS last_visit
    FROM {{completed_visits}} WHERE mrn IS NOT NULL AND visit_prov_id IS NOT NULL GROUP BY 1
)
SELECT *, 'saw_clinician' AS finding
FROM seen SEMI JOIN nurse_only USING (mrn) WHERE clinician_visits > 0
UNION ALL
SELECT *, 'unlisted' FROM seen ANTI JOIN nurse_only USING (mrn) WHERE clinician_visits = 0
