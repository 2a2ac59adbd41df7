SELECT orig_service_date, count(*) AS charge_lines,
       coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(22, 2) AS gross_amount,
       coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(22, 2) AS reversed_amount,
       (gross_amount + reversed_amount)::DECIMAL(22, 2) AS net_amount,
       count(*) FILTER (post_date - orig_service_date > 30) AS late_lines
FROM (SELECT DISTINCT * FROM charges) GROUP BY 1
