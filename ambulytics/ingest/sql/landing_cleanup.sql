WITH steps AS (
    SELECT *, true AS is_value,
           if(column_name IN ('benefit_plan_id', 'payor_id'), replace(text, '.0', ''), text)
               AS stripped
    FROM {{landing_text_values}}
)
SELECT column_name, count(*) FILTER (stripped <> text) AS values_stripped,
       count(*) FILTER (lower(rtrim(stripped, ' ')) = 'null') AS values_nulled,
       values_nulled + count(is_value) - count(text) AS nulls_after
FROM (DESCRIBE appointment_raw) LEFT JOIN steps USING (column_name)
WHERE column_type = 'VARCHAR' GROUP BY 1
