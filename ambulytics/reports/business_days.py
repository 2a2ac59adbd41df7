"""Lead times in business days, computed with the DataFrame API and with SQL."""

from pyspark.sql import DataFrame, SparkSession

from ambulytics.operators.calendars import (
    EXCLUSIVE,
    INCLUSIVE,
    business_days_between,
    register_business_days,
)
from ambulytics.sources.warehouse import read_tables

# The last three modes show how the function handles a spelled-out, an invalid and a null mode.
_CHART_CLOSURE_SQL = """
    SELECT mode_text, business_days, count(*) AS encounters
    FROM (
        SELECT mode_text,
               business_days(visit_end_dttm, date(enc_close_date), mode_text) AS business_days
        FROM {landing}
        LATERAL VIEW explode(array('inc', 'exc', 'Exclusive', 'bad', NULL)) AS mode_text
    )
    GROUP BY mode_text, business_days
"""


def compute_booking_lead_times(
    appointment: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compute the business days from booking and from cancellation to each appointment."""
    lead_columns = ("appt_made_date", "appt_date")
    notice_columns = ("appt_canc_dttm", "appt_time")
    df = appointment.select("csn", *lead_columns, *notice_columns)
    df = business_days_between(
        df, dim_date, *lead_columns, lead_inclusive=INCLUSIVE, lead_exclusive=EXCLUSIVE
    )
    return business_days_between(
        df, dim_date, *notice_columns, notice_default=None, notice_exclusive=EXCLUSIVE
    )


def compute_chart_closure_days(landing: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count encounters by mode and business days to chart closure, using the SQL function."""
    register_business_days(dim_date)
    return landing.sparkSession.sql(_CHART_CLOSURE_SQL, landing=landing)


def run_business_days_between(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each appointment's lead time and cancellation notice in business days."""
    return compute_booking_lead_times(
        *read_tables(spark, warehouse, "appointment", "dim_date")
    )


def run_business_days_in_sql(spark: SparkSession, warehouse: str) -> DataFrame:
    """Register the ``business_days`` SQL function and report the distribution of chart closure times."""
    return compute_chart_closure_days(
        *read_tables(spark, warehouse, "appointment_raw", "dim_date")
    )
