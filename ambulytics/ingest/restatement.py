"""Maintain monthly visit totals incrementally, without rescanning the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import SPECIALTY_COLUMN, visits
from ambulytics.functions.dates import truncate_to_month
from ambulytics.functions.text import parse_null_literal
from ambulytics.ingest.load import LandingZone
from ambulytics.sources.releases import Releases
from ambulytics.sources.warehouse import read_table

TOTALS_TABLE = "monthly_volume"
BASELINE_TOTALS_TABLE = "monthly_volume_before_loads"


def compute_monthly_totals(landing: DataFrame) -> DataFrame:
    """Count ``visits`` per specialty and month from raw or cleaned landing rows."""
    return (
        visits(landing.withColumn("csn", parse_null_literal("csn")))
        .groupBy(
            parse_null_literal(SPECIALTY_COLUMN).alias(SPECIALTY_COLUMN),
            truncate_to_month("appt_time").alias("month_start"),
        )
        .agg(F.count("*").alias("visits"))
    )


def apply_changes(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the totals by subtracting each changed row's old contribution and adding its new one."""
    csn = F.col("src_csn").alias("csn")
    retractions = compute_monthly_totals(changes.select(csn, "before.*")).withColumn(
        "visits", -F.col("visits")
    )
    additions = compute_monthly_totals(changes.select(csn, "after.*"))
    return (
        totals.unionByName(retractions)
        .unionByName(additions)
        .groupBy(SPECIALTY_COLUMN, "month_start")
        .agg(F.sum("visits").alias("visits"))
        .filter(F.col("visits") != 0)
    )


def update_totals(zone: LandingZone, totals_store: Releases) -> None:
    """Update the stored totals through the zone's latest load, saving a pre-load baseline on the first run."""
    if totals_store.last_number() == 0:
        with totals_store.draft() as release:
            release.write(
                TOTALS_TABLE,
                release.write(
                    BASELINE_TOTALS_TABLE, compute_monthly_totals(zone.initial_landing)
                ),
            )
    totals_release = totals_store.current()
    landing_release = zone.releases.current()
    last_applied_load = totals_release.notes.get("load_no", 0)
    if landing_release.number > last_applied_load and landing_release.holds("changes"):
        with totals_store.draft(totals_release) as release:
            changes = landing_release.read("changes").filter(
                F.col("load_no") > last_applied_load
            )
            release.write(
                TOTALS_TABLE, apply_changes(totals_release.read(TOTALS_TABLE), changes)
            )
            release.notes["load_no"] = landing_release.number


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the before and after totals and their difference per specialty and month."""
    return (
        before.withColumnRenamed("visits", "visits_before")
        .unionByName(
            after.withColumnRenamed("visits", "visits_after"), allowMissingColumns=True
        )
        .groupBy(SPECIALTY_COLUMN, "month_start")
        .agg(*[F.sum(name).alias(name) for name in ("visits_before", "visits_after")])
        .fillna(0)
        .withColumn("difference", F.col("visits_after") - F.col("visits_before"))
    )


def run_monthly_volume_restatement(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Load the archived files and show how they restate each month's visits."""
    zone = LandingZone.open(spark, warehouse, output)
    zone.load(read_table(spark, warehouse, "appointment_feed"))
    totals_store = Releases.open(spark, output, TOTALS_TABLE)
    update_totals(zone, totals_store)
    return compare_totals(
        totals_store.latest(BASELINE_TOTALS_TABLE), totals_store.latest(TOTALS_TABLE)
    )
