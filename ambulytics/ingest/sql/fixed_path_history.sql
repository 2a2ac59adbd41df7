WITH runs AS MATERIALIZED {{fixed_path_runs}},
files AS (SELECT drop_date, file_name, step FROM runs WHERE accepted),
landing AS MATERIALIZED {{landing_after_files}},
written AS (
    SELECT f.step, nullif(count(*) - count(stored.csn), 0) AS rows_inserted,
           nullif(count(stored.csn), 0) AS rows_updated
    FROM {{well_formed_lines}} l JOIN files f USING (drop_date, file_name)
    LEFT JOIN landing stored ON stored.step = f.step - 1 AND stored.csn = l.csn GROUP BY 1
)
SELECT run_date, accepted, bad_lines, rows_inserted, rows_updated,
       (SELECT count(*) FROM landing WHERE step = runs.step) AS landing_rows,
       (SELECT count(*) FROM landing
        WHERE step = runs.step AND lower(rtrim(appt_status, ' ')) = 'completed') AS completed_rows
FROM runs LEFT JOIN written ON written.step = runs.step AND accepted
