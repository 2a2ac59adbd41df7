SELECT date_trunc('week', order_date)::DATE - 7 * back::INT AS window_start,
       window_start + 28 AS window_end, protocol_name, count(*) AS order_rows,
       count(*) FILTER (kind = 'back office lab') AS back_office_lab,
       count(*) FILTER (kind = 'imaging') AS imaging,
       count(*) FILTER (kind = 'lab') AS lab,
       count(*) FILTER (kind = 'medications') AS medications,
       count(*) FILTER (kind = 'micro') AS micro,
       count(*) FILTER (kind = 'procedures') AS procedures,
       count(*) FILTER (kind = 'referral') AS referral
FROM {{typed_orders}}, range(4) weeks(back)
WHERE order_date IS NOT NULL GROUP BY 1, 3
