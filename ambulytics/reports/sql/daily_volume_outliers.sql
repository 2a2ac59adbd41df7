WITH days AS (
    SELECT calendar_date FROM dim_date WHERE isbusinessday AND calendar_date < DATE '2025-02-10'
), counted AS (
    SELECT dept_specialty_name, calendar_date, count(*) AS n
    FROM {{completed_visits}} JOIN days ON appt_date = calendar_date
    WHERE dept_specialty_name IS NOT NULL GROUP BY ALL
), series AS (
    SELECT dept_specialty_name, calendar_date, coalesce(n, 0) AS visits,
           CASE WHEN count(*) OVER w = 20 THEN median(visits) OVER w END AS baseline
    FROM (SELECT dept_specialty_name, min(calendar_date) AS lo, max(calendar_date) AS hi
          FROM counted GROUP BY 1)
    JOIN days ON calendar_date BETWEEN lo AND hi
    LEFT JOIN counted USING (dept_specialty_name, calendar_date)
    WINDOW w AS (PARTITION BY dept_specialty_name ORDER BY calendar_date
                 ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN baseline IS NULL THEN NULL
               WHEN pow(visits - baseline, 2) > 9 * (baseline + 1)
                   THEN if(visits > baseline, 'high', 'low')
               ELSE 'normal' END AS verdict
FROM series
