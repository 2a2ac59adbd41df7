-- One row per field of every data line, with the fault that the field has.
WITH layout AS (
    SELECT column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE appointment_raw)
), lines AS (
    SELECT *, string_split(regexp_replace(line_text, '\r$', ''), '|') AS fields
    FROM appointment_feed WHERE line_no <> 1
)
SELECT drop_date, file_name, line_no, len(fields)::INT AS field_count, place, column_name,
       nullif(fields[place], '') AS field,
       CASE WHEN field_count <> 51 THEN 1
            WHEN field IS NULL THEN if(column_name = 'csn', 2, NULL)
            WHEN column_type = 'VARCHAR'
                THEN if(length(field) > if(column_name = 'cancel_reason_cmt', 500, 200), 3, NULL)
            WHEN coalesce(year(try_cast(left(field, 10) AS DATE)), 0) < 1 THEN 4
            WHEN column_type = 'DATE' THEN if(regexp_full_match(field, '\d{4}-\d\d-\d\d'), NULL, 4)
            WHEN NOT regexp_full_match(
                field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?') THEN 4
       END AS fault
FROM lines, layout
