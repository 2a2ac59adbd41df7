WITH RECURSIVE bookings AS (
    SELECT csn, min(appt_made_date) AS made_on, max(appt_date) AS due_on,
           min(rescheduled_from_csn)
               FILTER (rescheduled_from_csn IN (SELECT csn FROM appointment)) AS parent
    FROM appointment WHERE csn IS NOT NULL GROUP BY 1
), descent AS (
    SELECT csn, csn AS first_csn, made_on, 0 AS reschedules FROM bookings WHERE parent IS NULL
    UNION ALL
    SELECT b.csn, first_csn, d.made_on, reschedules + 1
    FROM descent d JOIN bookings b ON b.parent = d.csn
)
SELECT csn, first_csn, reschedules, (due_on - d.made_on)::INT AS total_wait_days,
       first_csn IS NULL AS in_loop
FROM bookings LEFT JOIN descent d USING (csn) WHERE parent IS NOT NULL
