-- The landing table before any file (step 0) and after each accepted one.
WITH files AS MATERIALIZED {{accepted_files}} FROM {{landing_after_files}}
