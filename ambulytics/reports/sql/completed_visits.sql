-- The appointments that count as visits.
SELECT * FROM appointment WHERE csn IS NOT NULL AND lower(rtrim(appt_status, ' ')) = 'completed'
