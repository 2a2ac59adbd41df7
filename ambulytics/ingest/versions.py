"""Track appointment versions across feed files and preview what a load would overwrite."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.functions.pivots import pivot_sum
from ambulytics.ingest.feed import FILE, LINE_ORDER, clean, get_cleaned_feed_rows
from ambulytics.operators.ranking import top_per_key
from ambulytics.operators.sequences import collapse_runs
from ambulytics.operators.skew import HotKeys, skew_join
from ambulytics.sources.releases import publish_table
from ambulytics.sources.schemas import LANDING_SCHEMA
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table, read_tables

# A change in any of these columns starts a new version of an appointment.
VERSIONED_COLUMNS = ("appt_status", "appt_time", "payor_id")
CHANGE_TYPES = ("filled", "erased", "changed", "unchanged")

_LINES_PER_BLOCK = 50_000


def line_block() -> Column:
    """Return a key for each block of consecutive lines in a file, used to split skewed encounter ids."""
    return F.struct(*FILE, F.floor(F.col("line_no") / _LINES_PER_BLOCK))


def get_latest_appointment_versions(feed: DataFrame) -> DataFrame:
    """Return the latest record for each appointment, with its source file and version count.

    Records are ordered by the sender's extract date first, so a late-arriving old extract does not
    override newer data.
    """
    record = F.struct(*LANDING_SCHEMA.names, F.col("file_name").alias("source_file"))
    return (
        get_cleaned_feed_rows(feed)
        .groupBy("csn")
        .agg(
            F.max_by(record, F.struct("data_import_date", *LINE_ORDER)).alias("newest"),
            F.count("*").alias("versions"),
        )
        .select("newest.*", "versions")
    )


def build_appointment_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each appointment's status, time and payor, dated by file arrival."""
    lines = materialize(get_cleaned_feed_rows(feed, ["csn", *VERSIONED_COLUMNS]))
    blocks = HotKeys(lines, ["csn"]).split_by(line_block())
    return collapse_runs(
        lines, ["csn"], LINE_ORDER, VERSIONED_COLUMNS, F.lit(1), blocks
    ).select(
        "csn",
        F.col("run_no").cast("int").alias("version_no"),
        *VERSIONED_COLUMNS,
        F.col("run_start").alias("valid_from"),
        F.col("next_run_start").alias("valid_to"),
    )


def feed_column_changes(feed: DataFrame, landing: DataFrame) -> DataFrame:
    """Compare stored rows with each encounter's latest line and count values by column and change type."""
    columns_by_type = defaultdict(list)
    for field in LANDING_SCHEMA:
        if field.name != "csn":
            columns_by_type[field.dataType].append(field.name)
    columns = [name for names in columns_by_type.values() for name in names]
    latest_first = [F.desc(name) for name in LINE_ORDER]
    incoming_df = top_per_key(
        get_cleaned_feed_rows(feed), ["csn"], latest_first, 1, "recency"
    )
    incoming_df = incoming_df.withColumnsRenamed(
        {name: f"sent_{name}" for name in columns}
    )
    joined_df = clean(skew_join(landing, incoming_df, ["csn"]))
    change_arrays = [
        F.zip_with(
            F.array(*names),
            F.array(*[f"sent_{name}" for name in names]),
            _classify_change,
        )
        for names in columns_by_type.values()
    ]
    counts_df = (
        joined_df.select(
            F.posexplode(F.concat(*change_arrays)).alias("position", "effect")
        )
        .groupBy("position", "effect")
        .count()
        .groupBy("position")
        .agg(*pivot_sum("effect", {name: name for name in CHANGE_TYPES}, "count"))
    )
    column_names_df = feed.sparkSession.tvf.posexplode(F.lit(columns)).toDF(
        "position", "column_name"
    )
    return (
        column_names_df.join(counts_df, "position", "left").fillna(0).drop("position")
    )


def feed_stale_extracts(feed: DataFrame, landing: DataFrame) -> DataFrame:
    """Count, per file, the encounters that have a newer extract in the table or in an earlier file.

    Loads are last-write-wins regardless of extract date, so these records would overwrite newer data.
    """
    extract_date = F.col("data_import_date")
    prior_files_window = (
        Window.partitionBy("csn")
        .orderBy(*FILE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    incoming_df = get_cleaned_feed_rows(feed, ["csn", "data_import_date"])
    incoming_dates = incoming_df.groupBy("csn", *FILE).agg(
        F.max(extract_date).alias("extracted")
    )
    stored_dates = landing.groupBy("csn").agg(F.max(extract_date).alias("stored"))
    latest_known_date = F.greatest(
        "stored", F.max("extracted").over(prior_files_window)
    )
    return (
        incoming_dates.join(stored_dates, "csn", "left")
        .withColumn(
            "days_behind",
            F.greatest(F.datediff(latest_known_date, "extracted"), F.lit(0)),
        )
        .groupBy(*FILE)
        .agg(
            F.count("*").alias("encounters"),
            F.count_if(F.col("days_behind") > 0).alias("stale_encounters"),
            F.max("days_behind").alias("most_days_behind"),
        )
    )


def _classify_change(stored: Column, sent: Column) -> Column:
    return (
        F.when(stored.eqNullSafe(sent), "unchanged")
        .when(stored.isNull(), "filled")
        .when(sent.isNull(), "erased")
        .otherwise("changed")
    )


def run_feed_backfill_newest(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Compact the archived files and publish a table of each appointment's latest version."""
    feed = read_table(spark, warehouse, "appointment_feed")
    return publish_table(
        "newest_appointments", get_latest_appointment_versions(feed), output
    )


def run_appointment_version_history(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Publish the history of statuses, times and payors, which loads overwrite in the landing table."""
    feed = read_table(spark, warehouse, "appointment_feed")
    return publish_table(
        "appointment_versions", build_appointment_version_history(feed), output
    )


def run_feed_column_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Preview, column by column, what merging the archived files would change."""
    tables = read_tables(spark, warehouse, "appointment_feed", "appointment_raw")
    return feed_column_changes(*tables)


def run_feed_stale_extracts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report archived files that would overwrite newer data with an older extract."""
    tables = read_tables(spark, warehouse, "appointment_feed", "appointment_raw")
    return feed_stale_extracts(*tables)
