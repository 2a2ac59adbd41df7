SELECT DISTINCT *, slot_start + to_minutes(slot_minutes) AS slot_end
FROM provider_slot
WHERE prov_id IS NOT NULL AND slot_minutes BETWEEN 1 AND 1440
  AND slot_start::DATE IN (SELECT calendar_date FROM dim_date)
