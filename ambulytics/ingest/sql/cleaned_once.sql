-- Cleans whatever relation the enclosing statement calls uncleaned.
SELECT if(lower(rtrim(COLUMNS(*)::VARCHAR, ' ')) = 'null', NULL, COLUMNS(*)) AS '\0'
FROM (SELECT * REPLACE (replace(benefit_plan_id, '.0', '') AS benefit_plan_id,
                        replace(payor_id, '.0', '') AS payor_id)
      FROM uncleaned)
