-- The files that may be loaded, numbered in the order in which they apply.
SELECT drop_date, file_name, row_number() OVER (ORDER BY drop_date, file_name) AS step
FROM {{feed_file_validation}} WHERE accepted
