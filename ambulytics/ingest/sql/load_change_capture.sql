SELECT if(stored.csn IS NULL, 'INSERT', 'UPDATE') AS action, l.csn AS src_csn,
       drop_date AS src_import_date, file_name
FROM {{well_formed_lines}} l JOIN {{accepted_files}} f USING (drop_date, file_name)
LEFT JOIN {{landing_by_step}} stored ON stored.step = f.step - 1 AND stored.csn = l.csn
