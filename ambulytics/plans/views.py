"""Publish the standard reports as SQL views for analysts and dashboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ambulytics.clinic import EXTRACT_DATE
from ambulytics.operators.calendars import register_business_days
from ambulytics.reports.access import run_monthly_access
from ambulytics.reports.kpi import run_kpi_current
from ambulytics.reports.no_pcp import run_no_pcp_daily
from ambulytics.reports.order_sets import run_order_set_activations
from ambulytics.reports.patients import run_visits_by_year
from ambulytics.sources.schemas import TABLE_SCHEMAS
from ambulytics.sources.warehouse import register_temp_view, read_table

REPORT_VIEWS = (
    "kpi_history",
    "kpi_current",
    "eligible_encounters",
    "monthly_access",
    "order_set_activations",
    "no_pcp_patients",
    "no_pcp_daily",
    "visits_by_year",
)


def publish_reports(spark: SparkSession, warehouse: str, as_of: date) -> None:
    """Create or replace all ``REPORT_VIEWS`` as temporary views in the session.

    The current KPIs, the monthly access report and the daily roster each register their upstream
    view first and build on it.
    """
    run_kpi_current(spark, warehouse)
    run_monthly_access(spark, warehouse)
    run_order_set_activations(spark, warehouse)
    run_no_pcp_daily(spark, warehouse, as_of)
    run_visits_by_year(spark, warehouse)


def query_reports(
    spark: SparkSession, warehouse: str, query: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Run a SQL query with the tables, standard reports and ``business_days`` function registered."""
    for name in TABLE_SCHEMAS:
        register_temp_view(name, read_table(spark, warehouse, name))
    register_business_days(spark.table("dim_date"))
    publish_reports(spark, warehouse, as_of)
    return spark.sql(query)


def run_publish_report_views(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Register the eight standard reports as views and return the row and column count of each."""
    publish_reports(spark, warehouse, as_of)
    count_queries = [
        f"SELECT '{name}' AS report_name, count(*) AS row_count,"
        f" {len(spark.table(name).columns)} AS column_count FROM {name}"
        for name in REPORT_VIEWS
    ]
    return spark.sql(" UNION ALL ".join(count_queries))
