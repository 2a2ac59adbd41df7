-- The landing table at step 0 and after each of the caller's numbered files, loaded one at a time.
-- A row that is not real keeps the recursion going while the table is empty.
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT step, true AS is_real, l.* EXCLUDE (drop_date, file_name, line_no)
    FROM {{well_formed_lines}} l JOIN files USING (drop_date, file_name)
), states AS (
    FROM (SELECT 0::BIGINT AS step, true AS is_real, * FROM appointment_raw
          UNION ALL BY NAME SELECT 0 AS step, false AS is_real)
    UNION ALL
    FROM (
        WITH stored AS (
            SELECT * REPLACE (step + 1 AS step) FROM states
            WHERE step < (SELECT count(*) FROM files)
        ), uncleaned AS (
            SELECT stored.* FROM stored ANTI JOIN lines USING (step, csn)
            UNION ALL
            SELECT lines.* FROM lines LEFT JOIN stored USING (step, csn)
            WHERE lines.step IN (SELECT step FROM stored)
        )
        FROM {{cleaned_once}})
)
SELECT * EXCLUDE (is_real) FROM states WHERE is_real
