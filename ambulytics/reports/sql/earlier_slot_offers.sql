-- The patients of each provider and visit type choose one after another.
WITH RECURSIVE open_slots AS (
    SELECT * FROM {{offered_slots}} WHERE slot_start >= DATE '2025-02-10' AND slot_id NOT IN (
        SELECT slot_id FROM {{slot_holders}} WHERE DATE '2025-02-10' BETWEEN held_from AND held_until)
), on_offer AS MATERIALIZED (
    SELECT * FROM open_slots s ANTI JOIN open_slots r
      ON r.prov_id = s.prov_id AND r.slot_id < s.slot_id
     AND r.slot_start < s.slot_end AND s.slot_start < r.slot_end
), waiting AS (
    SELECT DISTINCT ON (csn) csn, visit_prov_id, prc_name, appt_made_date, appt_time,
           lower(rtrim(prc_name, ' ')) AS visit_type
    FROM {{booked_spans}}
    WHERE status = 'scheduled' AND appt_time::DATE > DATE '2025-02-10'
      AND csn IS NOT NULL AND prc_name IS NOT NULL AND appt_made_date IS NOT NULL
    ORDER BY csn, appt_time, appt_made_date, visit_prov_id, prc_name
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY visit_prov_id, visit_type ORDER BY appt_made_date, csn) AS turn
    FROM waiting
), choices AS (
    SELECT DISTINCT visit_prov_id, visit_type, 0::BIGINT AS turn, NULL::BIGINT AS slot_id,
           []::BIGINT[] AS taken
    FROM queue
    UNION ALL
    SELECT q.visit_prov_id, q.visit_type, q.turn, arg_min(s.slot_id, slot_start),
           list_append(taken, arg_min(s.slot_id, slot_start))
    FROM choices c
    JOIN queue q ON (q.visit_prov_id, q.visit_type, q.turn) = (c.visit_prov_id, c.visit_type, c.turn + 1)
    LEFT JOIN on_offer s
      ON prov_id = q.visit_prov_id AND lower(rtrim(s.prc_name, ' ')) = q.visit_type
     AND slot_start::DATE < appt_time::DATE AND NOT list_contains(taken, s.slot_id)
    GROUP BY 1, 2, 3, taken
)
SELECT csn, visit_prov_id, queue.prc_name, appt_made_date, appt_time, slot_id, slot_start,
       (appt_time::DATE - slot_start::DATE)::INT AS days_gained
FROM queue JOIN choices USING (visit_prov_id, visit_type, turn) LEFT JOIN on_offer USING (slot_id)
