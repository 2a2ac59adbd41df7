"""Clean, profile and reconcile the landing table independently of a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.functions.columns import all_not_null, sum_where
from ambulytics.functions.dates import truncate_to_month
from ambulytics.functions.text import (
    normalize_text,
    parse_null_literal,
    strip_float_artifact,
    whole_number,
)
from ambulytics.ingest.feed import FLOAT_ID_COLUMNS, TEXT_COLUMNS
from ambulytics.ingest.load import LandingZone
from ambulytics.sources.warehouse import read_table, read_tables


def count_cleanup_changes(landing: DataFrame) -> DataFrame:
    """Count, per text column, values stripped or nulled by one cleanup pass and nulls after it."""
    value = F.col("value")
    is_float_id = F.col("column_name").isin(*FLOAT_ID_COLUMNS)
    stripped = F.when(is_float_id, strip_float_artifact(value)).otherwise(value)
    becomes_null = F.isnull(parse_null_literal(stripped))
    counts = (
        landing.unpivot([], list(TEXT_COLUMNS), "column_name", "value")
        .filter(is_float_id | F.isnull(parse_null_literal(value)))
        .groupBy("column_name", value)
        .count()
        .groupBy("column_name")
        .agg(
            sum_where(stripped != value, "count").alias("values_stripped"),
            sum_where(becomes_null & value.isNotNull(), "count").alias("values_nulled"),
            sum_where(becomes_null, "count").alias("nulls_after"),
        )
    )
    column_names = landing.sparkSession.tvf.explode(F.lit(list(TEXT_COLUMNS))).toDF(
        "column_name"
    )
    return column_names.join(counts, "column_name", "left").fillna(0)


def profile_landing_columns(landing: DataFrame) -> DataFrame:
    """Compute missing-value counts and value statistics per month and text column."""
    value, count = F.col("value"), F.col("count")
    return (
        landing.withColumn("month_start", truncate_to_month("appt_time"))
        .unpivot("month_start", list(TEXT_COLUMNS), "column_name", "value")
        .groupBy("month_start", "column_name", value)
        .count()
        .withColumn("value", parse_null_literal(value))
        .groupBy("month_start", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_where(value.isNull(), count).alias("missing"),
            F.count(value).alias("distinct_values"),
            sum_where(all_not_null(whole_number(value)), count).alias("whole_numbers"),
            F.max(F.length(value)).alias("max_length"),
            F.min(F.when(all_not_null(value), F.struct(-count, value)))["value"].alias(
                "top_value"
            ),
        )
    )


def reconcile_landing_with_reporting(
    landing: DataFrame, appointment: DataFrame
) -> DataFrame:
    """Return the encounters with discrepancies between the landing and reporting tables.

    The landing table's history starts later, so reporting rows before its earliest appointment
    are not flagged as missing from it.
    """

    def normalize_for_comparison(df: DataFrame, is_landing: bool) -> DataFrame:
        return df.select(
            parse_null_literal("csn").alias("csn"),
            parse_null_literal("mrn").alias("mrn"),
            normalize_text(parse_null_literal("appt_status")).alias("status"),
            "appt_time",
            F.lit(is_landing).alias("is_landing"),
        ).filter(all_not_null("csn"))

    landing_rows = F.col("landing_rows")
    reporting_rows = F.col("reporting_rows")
    landing_start = (
        normalize_for_comparison(landing, True).agg(F.min("appt_time")).scalar()
    )
    issue = (
        F.when(reporting_rows == 0, "landing_only")
        .when(
            landing_rows == 0,
            F.when(F.col("latest") >= landing_start, "reporting_only"),
        )
        .when(F.col("differs"), "differs")
        .when(F.greatest(landing_rows, reporting_rows) > 1, "repeated")
    )
    return (
        normalize_for_comparison(landing, True)
        .union(normalize_for_comparison(appointment, False))
        .groupBy("csn", "mrn", "status", "appt_time")
        .agg(
            F.count_if("is_landing").alias("landing_rows"),
            F.count_if(~F.col("is_landing")).alias("reporting_rows"),
        )
        .groupBy("csn")
        .agg(
            F.sum(landing_rows).alias("landing_rows"),
            F.sum(reporting_rows).alias("reporting_rows"),
            F.bool_or(F.least(landing_rows, reporting_rows) == 0).alias("differs"),
            F.max("appt_time").alias("latest"),
        )
        .select("csn", issue.alias("issue"), landing_rows, reporting_rows)
        .filter(all_not_null("issue"))
    )


def run_landing_cleanup(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Clean the stored landing table without running a load, and report changes per column."""
    zone = LandingZone.open(spark, warehouse, output)
    before_cleanup = zone.landing()
    zone.repair()
    return count_cleanup_changes(before_cleanup)


def run_landing_column_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile the landing table by month to detect columns that became empty or changed format."""
    return profile_landing_columns(read_table(spark, warehouse, "appointment_raw"))


def run_landing_reporting_reconcile(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the encounters with discrepancies between the landing and reporting tables."""
    tables = read_tables(spark, warehouse, "appointment_raw", "appointment")
    return reconcile_landing_with_reporting(*tables)
