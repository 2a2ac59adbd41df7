WITH facts AS (
    SELECT side, appt_time,
           if(lower(rtrim(csn, ' ')) = 'null', NULL, csn) AS id,
           (if(lower(rtrim(mrn, ' ')) = 'null', NULL, mrn),
            nullif(lower(rtrim(appt_status, ' ')), 'null'), appt_time) AS fact
    FROM (SELECT 'landing' AS side, * FROM appointment_raw
          UNION ALL BY NAME SELECT 'reporting' AS side, * FROM appointment)
    WHERE id IS NOT NULL
), encounters AS (
    SELECT id AS csn, max(appt_time) AS latest,
           count(*) FILTER (side = 'landing') AS landing_rows,
           count(*) FILTER (side = 'reporting') AS reporting_rows,
           count(DISTINCT (side, fact)) <> 2 * count(DISTINCT fact) AS differs
    FROM facts GROUP BY 1
), checked AS (
    SELECT csn, CASE
        WHEN reporting_rows = 0 THEN 'landing_only'
        WHEN landing_rows = 0 THEN if(
            latest >= (SELECT min(appt_time) FROM facts WHERE side = 'landing'),
            'reporting_only', NULL)
        WHEN differs THEN 'differs'
        WHEN landing_rows + reporting_rows > 2 THEN 'repeated' END AS issue,
        landing_rows, reporting_rows
    FROM encounters
)
SELECT * FROM checked WHERE issue IS NOT NULL
