-- Each day's run, with the file that the path then holds and the number of loads accepted so far.
WITH files AS MATERIALIZED {{feed_file_validation}},
runs AS (
    SELECT DISTINCT ON (run_date) run_date, files.*
    FROM (SELECT unnest(generate_series(min(drop_date), max(drop_date), INTERVAL 1 DAY))::DATE AS run_date
          FROM files)
    JOIN files ON drop_date <= run_date ORDER BY run_date, drop_date DESC, file_name DESC
)
SELECT *, count(*) FILTER (accepted) OVER (ORDER BY run_date) AS step FROM runs
