WITH marked AS (
    SELECT *, row_number() OVER w AS place,
           place = 1 OR pcp IS DISTINCT FROM lag(pcp) OVER w AS opens
    FROM {{flagged_appointments}} WHERE mrn IS NOT NULL AND appt_date IS NOT NULL
    WINDOW w AS (PARTITION BY mrn ORDER BY appt_date, appt_time NULLS FIRST, pcp NULLS FIRST)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY mrn ORDER BY place))::INT AS spell_no FROM marked
)
SELECT mrn, spell_no, pcp AS pcp_prov_id, min(appt_date) AS first_date,
       max(appt_date) AS last_date, count(*) AS appointments,
       lead(first_date) OVER (PARTITION BY mrn ORDER BY spell_no) AS next_spell_date
FROM numbered GROUP BY 1, 2, 3
