-- Each slot with the bookings that overlap it, and the days on which they hold.
SELECT slot_id, coalesce(appt_made_date + 1, DATE '0001-01-01') AS held_from,
       if(status IS NOT DISTINCT FROM 'canceled', appt_canc_dttm::DATE, DATE '9999-12-31') AS held_until
FROM {{offered_slots}} JOIN {{booked_spans}}
  ON visit_prov_id = prov_id AND appt_time < slot_end AND slot_start < appt_end
