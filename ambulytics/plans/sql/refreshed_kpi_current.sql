-- The current KPIs over a reporting table whose landed encounters were replaced.
WITH landed AS (FROM {{loaded_landing}} WHERE csn IS NOT NULL),
refreshed AS (
    SELECT csn, appt_status, dept_specialty_name, month_start, fiscal_yearmonth, fiscal_year
    FROM appointment ANTI JOIN landed USING (csn)
    UNION ALL
    SELECT csn, appt_status, dept_specialty_name, month_start, fiscal_yearmonth, fiscal_year
    FROM landed LEFT JOIN dim_date ON calendar_date = appt_time::DATE
)
SELECT * FROM (WITH appointment AS (FROM refreshed) FROM {{kpi_current}})
