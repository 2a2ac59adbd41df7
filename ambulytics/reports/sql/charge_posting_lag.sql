WITH lines AS (
    SELECT *, (SELECT count(*) FROM dim_date
               WHERE isbusinessday AND calendar_date >= orig_service_date
                 AND calendar_date < post_date) AS business_days
    FROM (SELECT DISTINCT * FROM charges)
    WHERE post_date >= orig_service_date
      AND post_date IN (SELECT calendar_date FROM dim_date)
      AND orig_service_date IN (SELECT calendar_date FROM dim_date)
)
SELECT date_trunc('month', orig_service_date)::DATE AS service_month,
       date_diff('month', orig_service_date, post_date)::INT AS months_late,
       count(*) AS charge_lines, sum(coalesce(amount, 0))::DECIMAL(22, 2) AS net_amount,
       avg(business_days) AS mean_business_days,
       sum(charge_lines) OVER (PARTITION BY service_month ORDER BY months_late)
           / sum(charge_lines) OVER (PARTITION BY service_month) AS posted_share
FROM lines GROUP BY 1, 2
