WITH spans AS (
    SELECT prov_id, slot_start AS opens, slot_end AS closes, 'slot' AS kind FROM {{offered_slots}}
    UNION
    SELECT visit_prov_id, appt_time, appt_end, if(status IN ('completed', 'no show'), status, 'other')
    FROM {{booked_spans}}
    WHERE status IS DISTINCT FROM 'canceled' AND appt_time::DATE IN (SELECT calendar_date FROM dim_date)
), moments AS (
    SELECT DISTINCT prov_id, unnest([opens, closes, date_trunc('month', closes)::TIMESTAMP]) AS moment
    FROM spans
), stretches AS (
    SELECT prov_id, moment, list(kind) AS kinds, bool_or(kind = 'slot') AS offered,
           bool_or(kind <> 'slot') AS booked, any_value(micros) AS micros
    FROM (SELECT *, date_diff('microsecond', moment,
                              lead(moment) OVER (PARTITION BY prov_id ORDER BY moment)) AS micros
          FROM moments)
    JOIN spans USING (prov_id) WHERE opens <= moment AND moment < closes GROUP BY 1, 2
), uses AS (
    SELECT *, CASE WHEN NOT offered THEN 'outside' WHEN NOT booked THEN 'open'
                   WHEN 'completed' IN kinds THEN 'completed' WHEN 'no show' IN kinds THEN 'no show'
                   ELSE 'other' END AS outcome
    FROM stretches
)
SELECT prov_id, date_trunc('month', moment)::DATE AS month_start,
       sum(if(offered, micros, 0)) / 6e7 AS offered_minutes,
       sum(if(outcome = 'completed', micros, 0)) / 6e7 AS completed_minutes,
       sum(if(outcome = 'no show', micros, 0)) / 6e7 AS no_show_minutes,
       sum(if(outcome = 'other', micros, 0)) / 6e7 AS other_booked_minutes,
       sum(if(outcome = 'open', micros, 0)) / 6e7 AS open_minutes,
       sum(if(outcome = 'outside', micros, 0)) / 6e7 AS outside_minutes,
       1 - open_minutes / nullif(offered_minutes, 0) AS fill_rate
FROM uses GROUP BY 1, 2
