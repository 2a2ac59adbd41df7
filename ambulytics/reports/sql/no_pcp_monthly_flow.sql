WITH entries AS (
    SELECT mrn, earliest_no_pcp_appt_date AS came,
           if(min(pcp_update_date) < came, came, min(pcp_update_date)) AS went
    FROM {{no_pcp_patients}} GROUP BY 1, 2
), months AS (
    SELECT m::DATE AS month_start, least(last_day(m), DATE '2025-02-10') AS month_end
    FROM generate_series(DATE '2022-02-01', DATE '2025-02-01', INTERVAL 1 MONTH) t(m)
)
SELECT month_start,
       count(*) FILTER (came < month_start) - count(*) FILTER (went < month_start) AS opening,
       count(*) FILTER (came BETWEEN month_start AND month_end) AS entered,
       count(*) FILTER (went BETWEEN month_start AND month_end) AS assigned,
       opening + entered - assigned AS closing,
       median(went - came) FILTER (went BETWEEN month_start AND month_end) AS median_days_to_pcp
FROM months LEFT JOIN entries ON came <= month_end GROUP BY 1
