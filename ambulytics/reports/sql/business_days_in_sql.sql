WITH measured AS (
    SELECT (SELECT sum(isbusinessday::INT) FROM dim_date
            WHERE calendar_date >= visit_end_dttm AND calendar_date <= enc_close_date::DATE) AS inc,
           (SELECT sum(isbusinessday::INT) FROM dim_date
            WHERE calendar_date >= visit_end_dttm AND calendar_date < enc_close_date::DATE) AS exc
    FROM appointment_raw
)
SELECT *, count(*) AS encounters
FROM (SELECT unnest(['inc', 'exc', 'Exclusive', 'bad', NULL]) AS mode_text,
             unnest([inc, exc, exc, NULL, inc])::INT AS business_days
      FROM measured)
GROUP BY ALL
