-- Calendar days are numbered, so that a span is a range of numbers and needs no range join.
WITH numbered AS (
  SELECT calendar_date, count(*) OVER (ORDER BY calendar_date) AS nth FROM $db.dim_date),
spans AS (
  SELECT mrn, earliest_no_pcp_appt_date AS first_day, least(pcp_update_date, $today) AS last_day,
         (SELECT max(day) FROM $db.calendar_totals) AS past_calendar
  FROM $db.no_pcp_patients),
ranges AS (
  SELECT mrn, zeroifnull(opening.before.days) + 1 AS first_nth, closing.through.days AS last_nth
  FROM spans
  LEFT JOIN $db.calendar_totals opening ON opening.day = least(first_day, past_calendar)
  LEFT JOIN $db.calendar_totals closing ON closing.day = least(last_day, past_calendar)),
days AS (
  SELECT mrn, explode_outer(if(first_nth <= last_nth, sequence(first_nth, last_nth), NULL)) AS nth
  FROM ranges)
SELECT calendar_date, mrn FROM days LEFT JOIN numbered USING (nth)
