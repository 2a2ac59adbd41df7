SELECT mrn, $most_visits_by_year
FROM (
  SELECT mrn, visit_prov_id, visit_provider_name, year(appt_date) AS year, count(csn) AS visits
  FROM $db.appointment
  WHERE appt_date >= $first_year_start AND $completed AND mrn IS NOT NULL
    AND length(rtrim(visit_prov_id)) < $station_id_length
  GROUP BY ALL)
GROUP BY mrn
