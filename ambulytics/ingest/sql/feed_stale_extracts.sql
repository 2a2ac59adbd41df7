WITH sent AS (
    SELECT drop_date, file_name, csn, max(data_import_date) AS extracted
    FROM {{sent_rows}} GROUP BY ALL
), compared AS (
    SELECT *, greatest(0, greatest(
        (SELECT max(data_import_date) FROM appointment_raw r WHERE r.csn = s.csn),
        (SELECT max(extracted) FROM sent o
         WHERE o.csn = s.csn AND (o.drop_date, o.file_name) < (s.drop_date, s.file_name))
    ) - extracted) AS days_behind
    FROM sent s
)
SELECT drop_date, file_name, count(*) AS encounters,
       count(*) FILTER (days_behind > 0) AS stale_encounters,
       max(days_behind)::INT AS most_days_behind
FROM compared GROUP BY ALL
