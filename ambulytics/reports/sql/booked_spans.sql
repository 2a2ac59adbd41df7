SELECT *, lower(rtrim(appt_status, ' ')) AS status,
       appt_time + to_minutes(CASE
           WHEN regexp_full_match(appt_length, ' *[+-]?[0-9]{1,9} *')
                AND try_cast(appt_length AS INT) BETWEEN 1 AND 1440 THEN try_cast(appt_length AS INT)
           ELSE 1 END) AS appt_end
FROM appointment WHERE appt_time IS NOT NULL AND visit_prov_id IS NOT NULL
