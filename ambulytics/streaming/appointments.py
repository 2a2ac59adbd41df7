"""Streaming aggregations over the appointment reporting table, whose rows may arrive out of order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ambulytics.clinic import (
    EXTRACT_DATE,
    PCP_LOOKBACK_YEARS,
    SPECIALTY_COLUMN,
    has_pcp,
    is_seen_without_pcp,
    is_visit,
    visits,
)
from ambulytics.functions.columns import all_not_null
from ambulytics.functions.dates import lookback_start
from ambulytics.functions.windows import running_sum
from ambulytics.operators.intervals import merge_spans
from ambulytics.reports.no_pcp import EARLIEST_DATE_COLUMN, LATEST_DATE_COLUMN
from ambulytics.sources.releases import Release, Releases
from ambulytics.sources.warehouse import stream_table
from ambulytics.streaming.batches import publish_batches, read_state
from ambulytics.streaming.keyed import replace_rows, read_rows_by_key

EPISODE_GAP_DAYS = 30


def start_monthly_visit_counts(
    appointment_df: DataFrame, releases: Releases, interval: str | None = None
) -> StreamingQuery:
    """Count appointments and visits per specialty and month, with fiscal year-to-date visits.

    The state holds one row per specialty and month. The result is small and is republished in full,
    since a late row changes every subsequent year-to-date total in its fiscal year.
    """
    ytd_keys = [SPECIALTY_COLUMN, "fiscal_year"]

    def write_batch(monthly_df: DataFrame, release: Release) -> None:
        visits_ytd = running_sum("visits", ytd_keys, ["month_start"])
        release.write(
            "monthly_visit_counts", monthly_df.withColumn("visits_ytd", visits_ytd)
        )

    counts_df = appointment_df.groupBy(*ytd_keys, "month_start").agg(
        F.count("*").alias("appointments"), F.count_if(is_visit()).alias("visits")
    )
    return publish_batches(counts_df, releases, write_batch, "complete", interval)


def read_monthly_visit_counts(releases: Releases) -> DataFrame:
    """Read the monthly counts as of the latest micro-batch."""
    return releases.latest("monthly_visit_counts")


def start_no_pcp_watchlist(
    appointment_df: DataFrame,
    releases: Releases,
    since: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Track patients seen without a PCP on or after ``since``, until a later appointment has one.

    The state holds three dates per patient, so the result is independent of arrival order. State is
    never evicted, so moving ``since`` forward requires a new output folder.
    """
    no_pcp_date = F.when(is_seen_without_pcp(since), F.col("appt_date"))
    pcp_date = F.when(has_pcp(), F.col("appt_date"))

    def write_batch(patients_df: DataFrame, release: Release) -> None:
        has_later_pcp = F.col("last_pcp_appt_date") > F.col(LATEST_DATE_COLUMN)
        existing_df = read_rows_by_key(release, "watchlist", patients_df, "mrn")
        updates_df = patients_df.filter(~has_later_pcp.eqNullSafe(True))
        replace_rows(
            release,
            "watchlist",
            existing_df,
            updates_df,
            "mrn",
            F.year(LATEST_DATE_COLUMN),
        )

    patient_dates_df = (
        appointment_df.filter(all_not_null("mrn", F.coalesce(no_pcp_date, pcp_date)))
        .groupBy("mrn")
        .agg(
            F.min(no_pcp_date).alias(EARLIEST_DATE_COLUMN),
            F.max(no_pcp_date).alias(LATEST_DATE_COLUMN),
            F.max(pcp_date).alias("last_pcp_appt_date"),
        )
        .filter(all_not_null(LATEST_DATE_COLUMN))
    )
    return publish_batches(patient_dates_df, releases, write_batch, "update", interval)


def read_no_pcp_watchlist(releases: Releases) -> DataFrame:
    """Read the patients currently on the watchlist."""
    return releases.latest("watchlist")


def start_care_episodes(
    appointment_df: DataFrame,
    releases: Releases,
    interval: str | None = None,
    max_gap_days: int = EPISODE_GAP_DAYS,
) -> StreamingQuery:
    """Sessionize visits into episodes per patient and specialty. A late visit may merge two episodes.

    A session window would need a watermark, or would emit all episodes in every micro-batch. Instead,
    visits are grouped into time buckets short enough that all visits in one belong to the same episode.
    Each visit updates its bucket in the state store, which holds the only copy. Buckets within
    ``max_gap_days`` of each other are merged on read.
    """

    def write_batch(_changed_df: DataFrame, release: Release) -> None:
        release.notes["max_gap_days"] = max_gap_days

    time_bucket = F.floor(F.unix_date("appt_date") / (max_gap_days + 1)).alias(
        "stretch"
    )
    spans_df = (
        visits(appointment_df, "mrn", SPECIALTY_COLUMN, "appt_date")
        .groupBy("mrn", SPECIALTY_COLUMN, time_bucket)
        .agg(
            F.min("appt_date").alias("episode_start"),
            F.max("appt_date").alias("episode_end"),
            F.count("*").alias("visits"),
        )
    )
    return publish_batches(spans_df, releases, write_batch, "update", interval)


def read_care_episodes(releases: Releases) -> DataFrame:
    """Read all episodes, including those that are still open."""
    max_gap_days = releases.current().notes["max_gap_days"]
    span_cols = ("episode_start", "episode_end", "visits")
    buckets_df = (
        read_state(releases)
        .select("key.*", "value.*")
        .toDF("mrn", SPECIALTY_COLUMN, "stretch", *span_cols)
    )
    return merge_spans(buckets_df, ["mrn", SPECIALTY_COLUMN], *span_cols, max_gap_days)


def run_stream_monthly_visit_counts(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update monthly and year-to-date visit counts per specialty."""
    releases = Releases.open(spark, output, "monthly_visit_counts")
    appointment_df = stream_table(spark, warehouse, "appointment")
    start_monthly_visit_counts(appointment_df, releases, interval).awaitTermination()
    return read_monthly_visit_counts(releases)


def run_stream_no_pcp_watchlist(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    interval: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Incrementally update the watchlist of patients last seen without a PCP."""
    releases = Releases.open(spark, output, "no_pcp_watchlist")
    appointment_df = stream_table(spark, warehouse, "appointment")
    since = lookback_start(as_of, PCP_LOOKBACK_YEARS)
    start_no_pcp_watchlist(appointment_df, releases, since, interval).awaitTermination()
    return read_no_pcp_watchlist(releases)


def run_stream_care_episodes(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each patient's episodes of care."""
    releases = Releases.open(spark, output, "care_episodes")
    appointment_df = stream_table(spark, warehouse, "appointment")
    start_care_episodes(appointment_df, releases, interval).awaitTermination()
    return read_care_episodes(releases)
