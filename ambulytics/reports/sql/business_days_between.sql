SELECT csn, appt_made_date, appt_date, appt_canc_dttm, appt_time,
    (SELECT sum(isbusinessday::INT) FROM dim_date
     WHERE calendar_date >= appt_made_date AND calendar_date <= appt_date)::INT AS lead_inclusive,
    (SELECT sum(isbusinessday::INT) FROM dim_date
     WHERE calendar_date >= appt_made_date AND calendar_date < appt_date)::INT AS lead_exclusive,
    (SELECT sum(isbusinessday::INT) FROM dim_date
     WHERE calendar_date >= appt_canc_dttm AND calendar_date <= appt_time)::INT AS notice_default,
    (SELECT sum(isbusinessday::INT) FROM dim_date
     WHERE calendar_date >= appt_canc_dttm AND calendar_date < appt_time)::INT AS notice_exclusive
FROM appointment
