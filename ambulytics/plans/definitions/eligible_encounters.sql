WITH procedures AS (
  SELECT proc_id, proc_name, bigint(row_number() OVER (ORDER BY proc_name, proc_id)) AS number
  FROM $db.dim_procedure),
-- A line's code, padding and procedure are packed into one number, whose least needs no sort.
least_lines AS (
  SELECT pat_enc_csn_id,
         min(shiftleft(array_position(array($visit_codes), rtrim(cpt_code)) - 1, 57)
             + shiftleft(bigint(length(cpt_code) - length(rtrim(cpt_code))), 26)
             + coalesce(number, 0)) AS line
  FROM $db.charges LEFT JOIN procedures USING (proc_id)
  WHERE orig_service_date >= $access_start AND rtrim(cpt_code) IN ($visit_codes)
  GROUP BY ALL),
billed AS (
  SELECT pat_enc_csn_id, proc_name, array($visit_codes)[int(shiftright(line, 57))] AS code,
         space(int(shiftright(line, 26) % shiftleft(1L, 31))) AS padding
  FROM least_lines LEFT JOIN procedures ON number = line % shiftleft(1L, 26)),
bookings AS (
  SELECT *, row_number() OVER (PARTITION BY csn ORDER BY $latest_booking_first) AS recency
  FROM $db.appointment
  WHERE appt_date IN (SELECT calendar_date FROM $db.dim_date))
SELECT pat_enc_csn_id, mrn,
       if(code IN ($new_patient_codes), 'new_patient', 'follow_up') AS patient_status,
       concat(code, padding) AS cpt_code, proc_name AS procedure,
       department_name, activity_name, subdivision_name, provider_specialty,
       d.month_start, year(appt_time) AS calendar_year,
       concat(d.calendar_year, '_Q', calendar_quarter_of_year) AS year_quarter,
       appt_made_date, appt_time, appt_date,
       date_format(d.month_start, 'yyyy_MM') AS year_month, days_to_appt,
       if($db.whole_number(days_to_appt) > $target_days,
          'over $target_days', '$target_days or less') AS appt_tat
FROM billed
JOIN bookings ON csn = pat_enc_csn_id AND recency = 1
JOIN $db.dim_date d ON calendar_date = appt_date
