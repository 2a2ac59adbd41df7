WITH days AS (
    SELECT calendar_date AS day,
           lag(calendar_date) OVER (PARTITION BY isodow(calendar_date) ORDER BY calendar_date) AS earlier
    FROM dim_date WHERE isodow(calendar_date) > 5 OR isbusinessday IS NOT false
    QUALIFY earlier IS NOT NULL
), patterns AS (
    SELECT DISTINCT prov_id, slot_start::DATE AS slot_day, slot_start::TIME AS clock, slot_minutes
    FROM {{offered_slots}}
), entries AS (
    SELECT prov_id, day, slot_minutes, new.slot_day IS NOT NULL AS is_new, old.slot_day IS NOT NULL AS is_old
    FROM (SELECT * FROM days JOIN patterns ON slot_day = day) new
    FULL JOIN (SELECT * FROM days JOIN patterns ON slot_day = earlier) old
        USING (prov_id, day, clock, slot_minutes)
), weeks AS (
    SELECT prov_id, date_trunc('week', day)::DATE AS week_start,
           (count(DISTINCT day) FILTER (is_new <> is_old))::INT AS days_changed,
           count(*) FILTER (NOT is_old) AS slots_added, count(*) FILTER (NOT is_new) AS slots_removed,
           count(*) FILTER (is_new AND is_old) AS slots_kept,
           sum(slot_minutes * (is_new::INT - is_old::INT))::BIGINT AS minutes_change
    FROM entries GROUP BY 1, 2 HAVING days_changed > 0
), waits AS (
    SELECT prov_id, date_trunc('week', measure_date)::DATE AS week_start, avg(days_to_third) AS wait
    FROM {{third_next_available}} GROUP BY 1, 2
)
SELECT weeks.*, now.wait AS mean_wait, before.wait AS previous_mean_wait
FROM weeks
LEFT JOIN waits now ON now.prov_id = weeks.prov_id AND now.week_start = weeks.week_start
LEFT JOIN waits before ON before.prov_id = weeks.prov_id AND before.week_start = weeks.week_start - 7
