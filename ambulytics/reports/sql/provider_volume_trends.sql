WITH counted AS (
    SELECT visit_prov_id, date_trunc('month', appt_date)::DATE AS month_start, count(*) AS n
    FROM {{completed_visits}}
    WHERE visit_prov_id IS NOT NULL AND appt_date IN (SELECT calendar_date FROM dim_date)
    GROUP BY ALL
), series AS (
    SELECT visit_prov_id, month_start, coalesce(n, 0) AS visits
    FROM (SELECT visit_prov_id,
                 unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
                     AS month_start
          FROM counted GROUP BY 1)
    LEFT JOIN counted USING (visit_prov_id, month_start)
)
SELECT *, lag(visits, 12) OVER w AS visits_last_year,
       (visits - visits_last_year) / nullif(visits_last_year, 0) AS yearly_change,
       (sum(visits) OVER (w ROWS 11 PRECEDING))::BIGINT AS trailing_visits,
       (rank() OVER (PARTITION BY month_start ORDER BY visits DESC))::INT AS month_rank
FROM series WINDOW w AS (PARTITION BY visit_prov_id ORDER BY month_start)
