-- The landing table after the last accepted file.
SELECT * EXCLUDE (step) FROM {{landing_by_step}}
WHERE step = (SELECT count(*) FROM {{accepted_files}})
