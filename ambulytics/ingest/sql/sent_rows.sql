-- The cleaned, well-formed lines that name an encounter.
WITH uncleaned AS {{well_formed_lines}}
SELECT * FROM {{cleaned_once}} WHERE csn IS NOT NULL
