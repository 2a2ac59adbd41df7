WITH stays AS (
    SELECT DISTINCT csn, checkin_dttm AS came, checkout_dttm AS went, came::DATE AS visit_date,
           if(lower(rtrim(department_name, ' ')) = 'null', NULL, department_name) AS department
    FROM appointment_raw WHERE went > came AND went::DATE = came::DATE
), arrivals AS (
    SELECT *, (SELECT count(*) FROM stays o
               WHERE o.department IS NOT DISTINCT FROM s.department AND o.visit_date = s.visit_date
                 AND o.came <= s.came AND s.came < o.went) AS present
    FROM stays s
)
SELECT department AS department_name, visit_date, count(*) AS stays, max(present) AS peak_patients,
       first(came ORDER BY present DESC, came) AS peak_time
FROM arrivals GROUP BY 1, 2
