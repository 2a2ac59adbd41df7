SELECT * EXCLUDE (drop_date, file_name, line_no), file_name AS source_file,
       count(*) OVER (PARTITION BY csn) AS versions
FROM {{sent_rows}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY csn ORDER BY data_import_date DESC, drop_date DESC, file_name DESC, line_no DESC)
