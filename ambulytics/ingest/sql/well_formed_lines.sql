-- The data lines without a fault, typed as the landing table's columns.
SELECT drop_date, file_name, line_no,
       unnest(cast_to_type(fields::JSON, (SELECT r FROM appointment_raw r LIMIT 1)))
FROM (SELECT drop_date, file_name, line_no, map(list(column_name), list(field)) AS fields
      FROM {{feed_fields}} GROUP BY ALL HAVING count(fault) = 0)
