WITH seen AS (
    SELECT DISTINCT ON (csn) csn, mrn, appt_date, dept_specialty_name AS specialty,
           year(appt_date)::INT AS visit_year,
           visit_year - (SELECT min(year(birth_date)) FROM patient WHERE mrn = v.mrn) AS age
    FROM {{completed_visits}} v WHERE mrn IS NOT NULL AND appt_date IS NOT NULL
    ORDER BY appt_date, mrn, dept_specialty_name NULLS FIRST
), banded AS (
    SELECT *, if(age >= 0, least(age // 10 * 10, 90), NULL)::INT AS band,
           (appt_date - min(appt_date) OVER (PARTITION BY mrn))::INT AS day_offset
    FROM seen
), ageless AS (
    SELECT * REPLACE (
        if(count(DISTINCT mrn) OVER (PARTITION BY visit_year, specialty, band) < 11, NULL, band) AS band)
    FROM banded
), placeless AS (
    SELECT * REPLACE (
        if(count(DISTINCT mrn) OVER (PARTITION BY visit_year, specialty, band) < 11, NULL, specialty)
            AS specialty)
    FROM ageless
)
SELECT sha256('study-1:' || csn) AS visit_key, sha256('study-1:' || mrn) AS patient_key, visit_year,
       day_offset, band AS age_band, specialty AS dept_specialty_name,
       (SELECT coalesce(list_sort(list_distinct(list(rtrim(cpt_code, ' ')))), [])
        FROM charges WHERE pat_enc_csn_id = csn) AS cpt_codes
FROM placeless
QUALIFY count(DISTINCT mrn) OVER (PARTITION BY visit_year, specialty, band) >= 11
