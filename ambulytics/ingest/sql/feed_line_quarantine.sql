SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
       ['field_count', 'missing_key', 'too_long', 'bad_datetime'][fault] AS reason,
       if(fault = 1, NULL, column_name) AS column_name, field_count, line_text
FROM {{feed_fields}} JOIN appointment_feed USING (file_name, line_no)
WHERE fault IS NOT NULL ORDER BY fault, place
