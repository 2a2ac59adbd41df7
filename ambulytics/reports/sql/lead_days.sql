-- Each spelling of a lead time, with the whole number that it reads as.
SELECT DISTINCT days_to_appt, CASE
    WHEN trim(days_to_appt, ' ') = '' THEN 0
    WHEN regexp_full_match(days_to_appt, ' *[+-]?[0-9]{1,9} *') THEN days_to_appt::INT
    END AS wait
FROM appointment
