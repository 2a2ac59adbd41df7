WITH RECURSIVE patients AS (SELECT mrn FROM {{no_pcp_outreach_list}}),
pairs AS (
    SELECT mrn, prov_id, count(DISTINCT appt_date) AS visit_days, max(appt_date) AS last_visit,
           row_number() OVER (ORDER BY visit_days DESC, last_visit DESC, mrn, prov_id) AS turn
    FROM appointment JOIN patients USING (mrn) JOIN dim_provider ON prov_id = visit_prov_id
    WHERE lower(rtrim(appt_status, ' ')) = 'completed'
      AND appt_date BETWEEN DATE '2022-02-01' AND DATE '2025-02-10'
      AND lower(rtrim(dept_specialty_name, ' '))
          IN ('family medicine', 'internal medicine', 'pediatrics specialties', 'primary care')
      AND length(rtrim(prov_id, ' ')) < 7
    GROUP BY 1, 2
), share AS (
    SELECT ceil(count(DISTINCT mrn) / count(DISTINCT prov_id)) AS capacity FROM pairs
), walk(turn, accepted, mrns, providers) AS (
    SELECT 0::BIGINT, false, []::VARCHAR[], []::VARCHAR[]
    UNION ALL
    SELECT p.turn,
           NOT list_contains(mrns, mrn) AND len([x FOR x IN providers IF x = prov_id]) < capacity AS fits,
           if(fits, list_append(mrns, mrn), mrns), if(fits, list_append(providers, prov_id), providers)
    FROM walk w JOIN pairs p ON p.turn = w.turn + 1, share
)
SELECT mrn,
       CASE WHEN prov_id IS NOT NULL THEN 'proposed'
            WHEN mrn IN (SELECT mrn FROM pairs) THEN 'providers_full' ELSE 'no_candidate' END AS outcome,
       prov_id, visit_days, last_visit
FROM patients LEFT JOIN (SELECT * FROM pairs JOIN walk USING (turn) WHERE accepted) USING (mrn)
