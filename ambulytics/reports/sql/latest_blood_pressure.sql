WITH readings AS (
    SELECT DISTINCT mrn, appt_time AS measured_at, try_cast(bp_systolic AS INT) AS systolic,
           try_cast(bp_diastolic AS INT) AS diastolic, systolic >= 140 OR diastolic >= 90 AS is_high
    FROM appointment_raw
    WHERE appt_time IS NOT NULL AND lower(rtrim(mrn, ' ')) <> 'null'
      AND regexp_full_match(bp_systolic, ' *[+-]?[0-9]{1,9} *')
      AND regexp_full_match(bp_diastolic, ' *[+-]?[0-9]{1,9} *')
      AND systolic BETWEEN 50 AND 300 AND diastolic BETWEEN 20 AND 200 AND systolic > diastolic
)
SELECT *, count(*) OVER w AS readings, count(*) FILTER (is_high) OVER w AS high_readings
FROM readings WINDOW w AS (PARTITION BY mrn)
QUALIFY row_number() OVER (w ORDER BY measured_at DESC, systolic, diastolic) = 1
