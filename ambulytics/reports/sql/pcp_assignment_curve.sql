WITH entries AS (
    SELECT mrn, only_nurse_encs, earliest_no_pcp_appt_date AS came,
           coalesce(min(pcp_update_date) <= DATE '2025-02-10', false) AS got_one,
           greatest(least(min(pcp_update_date), DATE '2025-02-10') - came, 0)::INT AS duration_days
    FROM {{no_pcp_patients}} WHERE came <= DATE '2025-02-10' GROUP BY 1, 2, 3
), steps AS (
    SELECT only_nurse_encs, duration_days,
           (SELECT count(*) FROM entries o WHERE o.only_nurse_encs = e.only_nurse_encs
                                             AND o.duration_days >= e.duration_days) AS at_risk,
           count(*) FILTER (got_one) AS assigned, count(*) FILTER (NOT got_one) AS censored
    FROM entries e GROUP BY 1, 2
)
SELECT *, product(1 - assigned / at_risk)
    OVER (PARTITION BY only_nurse_encs ORDER BY duration_days) AS still_without_share
FROM steps
