-- Every appointment, with its status in one spelling and the facts about its PCP.
SELECT *,
       coalesce(rtrim(pcp_prov_id, ' ') NOT IN ('44444', '55555', '88888', '80355555'), false)
           AS with_pcp,
       CASE WHEN with_pcp THEN rtrim(pcp_prov_id, ' ') END AS pcp,
       lower(rtrim(appt_status, ' ')) AS status,
       upper(rtrim(dept_specialty_name, ' '))
           IN ('FAMILY MEDICINE', 'INTERNAL MEDICINE', 'PEDIATRICS SPECIALTIES', 'PRIMARY CARE')
           AS in_primary_care,
       status = 'completed' AND in_primary_care AND NOT with_pcp AS seen_without_pcp
FROM appointment
