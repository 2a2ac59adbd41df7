"""Persist the standard reports and ``business_days`` in the catalog so other sessions can use them by name.

A catalog stores views as SQL text and cannot store a DataFrame, so the ``definitions`` directory defines
the eight reports as Spark SQL templates. Codes and thresholds are substituted from the Python constants,
and the tests check each view against its DataFrame implementation. The views live as long as the session's
catalog: permanently with a metastore, otherwise until the application ends.
"""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics import clinic
from ambulytics.functions.dates import truncate_to_month
from ambulytics.operators.calendars import define_business_days
from ambulytics.plans.views import REPORT_VIEWS
from ambulytics.reports import access, kpi, patients
from ambulytics.sources.schemas import TABLE_SCHEMAS
from ambulytics.sources.warehouse import resolve_table_paths

DATABASE = "clinic_reports"

_SOURCE_TABLES = """
    appointment charges dim_date dim_procedure nurse_only order_activations patient pcp_snapshot
""".split()

_HELPER_FUNCTIONS = (
    """ratio(part BIGINT, whole BIGINT)
    RETURN try_divide(CAST(part AS DECIMAL(19, 0)), CAST(whole AS DECIMAL(19, 0)))
    """,
    r"""whole_number(text STRING)
    RETURN CASE WHEN trim(text) = '' THEN 0
                WHEN trim(text) RLIKE r'\A[+-]?[0-9]{1,9}\z' THEN try_cast(trim(text) AS INT) END
    """,
)


def publish_catalog(
    spark: SparkSession,
    warehouse: str,
    as_of: date | None = None,
    database: str = DATABASE,
) -> None:
    """Create or replace the source views, report views and SQL functions in a database. No rows are read.

    If ``as_of`` is omitted, the reports use the current date at query time.
    """
    db = _quote_identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(
        f"COMMENT ON DATABASE {db} IS {_format_string_literals([_format_database_comment(warehouse)])}"
    )
    for name in _SOURCE_TABLES:
        _create_source_view(spark, warehouse, db, name)
    for definition in _HELPER_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE FUNCTION {db}.{definition}")
    define_business_days(spark, db)
    params = {"db": db, **_get_template_params(as_of)}
    for name in ("monthly_visits", *REPORT_VIEWS):
        sql_template = (
            files(__package__)
            .joinpath(f"definitions/{name}.sql")
            .read_text(encoding="utf-8")
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {db}.{name} AS {Template(sql_template).substitute(params)}"
        )


def refresh_catalog_sources(spark: SparkSession, warehouse: str) -> None:
    """Point the ``appointment`` view in each of this warehouse's databases at the latest published table.

    Files added to or replaced in an extract are picked up without a refresh.
    """
    for database in spark.catalog.listDatabases():
        if database.description == _format_database_comment(warehouse):
            _create_source_view(
                spark, warehouse, _quote_identifier(database.name), "appointment"
            )


def build_monthly_scorecard(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Report monthly volume, access and patients without a PCP, using only published catalog objects."""
    db = _quote_identifier(database)
    kpi_history, kpi_current, encounters, monthly_access, no_pcp_daily = [
        spark.table(f"{db}.{name}")
        for name in (
            "kpi_history",
            "kpi_current",
            "eligible_encounters",
            "monthly_access",
            "no_pcp_daily",
        )
    ]
    wait_expr = f"{db}.business_days(appt_made_date, appt_date, 'exc') AS wait"
    facts = [
        kpi_history.select(
            "month_start", F.col("specialty_monthly_total").alias("visits")
        ),
        kpi_current.select("month_start", "visits", "target_average_monthly_volume"),
        encounters.selectExpr("month_start", "patient_status", wait_expr),
        monthly_access.select(
            F.col("month_end").alias("month_start"), "new_pt_within_ten"
        ),
        no_pcp_daily.select(
            truncate_to_month("calendar_date").alias("month_start"), "mrn"
        ).distinct(),
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), facts)
        .dropna(subset="month_start")
        .groupBy("month_start")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("target_average_monthly_volume").alias("target_visits"),
            F.max("new_pt_within_ten").alias("new_pt_within_ten"),
            F.avg(F.when(clinic.is_new_patient(), F.col("wait"))).alias(
                "mean_business_wait"
            ),
            F.count("mrn").alias("patients_without_pcp"),
        )
    )


def run_lasting_report_catalog(
    spark: SparkSession,
    warehouse: str,
    as_of: date = clinic.EXTRACT_DATE,
    database: str = DATABASE,
) -> DataFrame:
    """Publish the standard reports to the catalog and build a scorecard from them in a new session."""
    publish_catalog(spark, warehouse, as_of, database)
    return build_monthly_scorecard(spark.newSession(), database)


def _create_source_view(
    spark: SparkSession, warehouse: str, db: str, name: str
) -> None:
    """Create a view over a table's Parquet files. Unlike a catalog table, it re-lists them on every query."""
    columns = ", ".join(TABLE_SCHEMAS[name].names)
    null_columns = ", ".join(
        f"NULL::{c.dataType.simpleString()} AS {c.name}" for c in TABLE_SCHEMAS[name]
    )
    scans = [
        f"SELECT {columns} FROM parquet.{_quote_identifier(path)}"
        for path in resolve_table_paths(spark, warehouse, name)
    ]
    query = " UNION ALL ".join(scans) or f"SELECT {null_columns} LIMIT 0"
    spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {query}")


def _get_template_params(as_of: date | None) -> dict[str, object]:
    today = f"DATE '{as_of}'" if as_of else "current_date()"
    order_counts = [
        f"count(if(lower(rtrim(order_type)) = '{order_type.lower()}', order_description, NULL)) AS {name}"
        for name, order_type in clinic.ORDER_TYPES.items()
    ]
    max_visits_by_year = [
        f"max(if(year = {y}, visits, NULL)) AS year_{y}"
        for y in patients.REPORTED_YEARS
    ]
    return {
        "today": today,
        "completed": "lower(rtrim(appt_status)) = 'completed'",
        "history_years": kpi.HISTORY_YEARS,
        "target_growth": kpi.TARGET_GROWTH,
        "access_start": f"DATE '{clinic.ACCESS_START}'",
        "target_days": clinic.ACCESS_TARGET_DAYS,
        "new_patient_codes": _format_string_literals(clinic.NEW_PATIENT_CODES),
        "visit_codes": _format_string_literals(clinic.VISIT_CODES),
        "latest_booking_first": ", ".join(
            f"{name} DESC" for name in access.BOOKING_ORDER
        ),
        "order_type_counts": ", ".join(order_counts),
        "lookback_start": f"trunc(add_months({today}, {-12 * clinic.PCP_LOOKBACK_YEARS}), 'month')",
        "primary_care": _format_string_literals(
            map(str.lower, clinic.PRIMARY_CARE_SPECIALTIES)
        ),
        "pcp_placeholders": _format_string_literals(clinic.PCP_PLACEHOLDERS),
        "first_year_start": f"DATE '{min(patients.REPORTED_YEARS)}-01-01'",
        "station_id_length": clinic.STATION_ID_LENGTH,
        "most_visits_by_year": ", ".join(max_visits_by_year),
    }


def _format_database_comment(warehouse: str) -> str:
    return f"Standard reports on {warehouse}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _format_string_literals(values: Iterable[str]) -> str:
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
