WITH slots AS {{offered_slots}},
days AS (
    SELECT prov_id, calendar_date AS measure_date
    FROM (SELECT prov_id, min(slot_start)::DATE AS first_day FROM slots GROUP BY 1)
    JOIN dim_date ON isbusinessday AND calendar_date BETWEEN first_day AND DATE '2025-02-10'
    UNION
    SELECT prov_id, DATE '2025-02-10' FROM slots
), open_starts AS (
    SELECT DISTINCT prov_id, measure_date, slot_start
    FROM (SELECT * FROM days JOIN slots USING (prov_id) WHERE slot_start >= measure_date) s
    ANTI JOIN {{slot_holders}} h ON h.slot_id = s.slot_id AND measure_date BETWEEN held_from AND held_until
)
SELECT prov_id, measure_date, min(slot_start, 3)[3] AS third_slot_start,
       (third_slot_start::DATE - measure_date)::INT AS days_to_third
FROM days LEFT JOIN open_starts USING (prov_id, measure_date) GROUP BY 1, 2
