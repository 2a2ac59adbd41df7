WITH slots AS (
    SELECT *, row_number() OVER (ORDER BY starts, visit_prov_id, csn, minutes) AS place,
           starts::DATE AS slot_date, starts + to_minutes(minutes) AS ends
    FROM (SELECT DISTINCT csn, visit_prov_id, appt_time AS starts,
                 try_cast(appt_length AS INT) AS minutes
          FROM {{flagged_appointments}}
          WHERE csn IS NOT NULL AND visit_prov_id IS NOT NULL AND appt_time IS NOT NULL
            AND status IS DISTINCT FROM 'canceled' AND minutes BETWEEN 1 AND 1440
            AND regexp_full_match(appt_length, ' *[+-]?[0-9]{1,9} *'))
), compared AS (
    SELECT s.*, count(o.place) AS rivals, max(o.ends) FILTER (o.place < s.place) AS busy_until
    FROM slots s LEFT JOIN slots o
      ON o.visit_prov_id = s.visit_prov_id AND o.slot_date = s.slot_date AND o.place <> s.place
     AND o.starts < s.ends AND s.starts < o.ends
    GROUP BY ALL
)
SELECT visit_prov_id, slot_date, count(*) AS slots, sum(minutes)::BIGINT AS booked_minutes,
       sum(greatest(epoch_us(ends) - epoch_us(greatest(starts, busy_until)), 0)) / 6e7
           AS covered_minutes,
       count(*) FILTER (rivals > 0) AS overlapping_slots
FROM compared GROUP BY 1, 2
