"""Stream the daily appointment files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ambulytics.functions.columns import all_not_null
from ambulytics.functions.dates import truncate_to_month
from ambulytics.functions.text import normalize_text
from ambulytics.ingest.feed import LINE_ORDER, get_cleaned_feed_rows
from ambulytics.ingest.load import LandingZone
from ambulytics.ingest.versions import line_block
from ambulytics.operators.ranking import last_per_key
from ambulytics.operators.sequences import with_previous
from ambulytics.operators.skew import HotKeys
from ambulytics.sources.drop_folder import list_drop_dates, stream_file_arrivals
from ambulytics.sources.releases import Release, Releases
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import stream_table
from ambulytics.streaming.batches import publish_batches, start_stream
from ambulytics.streaming.keyed import replace_rows, read_rows_by_key

_UNDATED_PARTITION_COUNT = 64


def start_appointment_files(
    drop_folder: str, landing_zone: LandingZone, interval: str | None = None
) -> StreamingQuery:
    """Merge each new delivery into the landing zone. Rejected files are recorded without failing the stream.

    Spark's own micro-batch limits select files by timestamp and could split a multi-part delivery
    across batches. The stream therefore only signals arrivals, and the landing zone loads complete
    deliveries, in order and in bounded batches. Files it has already seen are skipped, so replays and
    interleaved batch loads are idempotent.

    After the first micro-batch, a running stream reads only the drop dates whose folders have changed.
    """
    spark = landing_zone.releases.spark
    seen_timestamps = {}

    def load_batch(arrivals_df: DataFrame, _batch_id: int) -> None:
        timestamps = list_drop_dates(spark, drop_folder)
        changed_dates = {day for day, _ in timestamps.items() - seen_timestamps.items()}
        landing_zone.load_folder(
            drop_folder,
            changed_dates | {day for (day,) in arrivals_df.distinct().collect()},
        )
        seen_timestamps.update(timestamps)

    return start_stream(
        stream_file_arrivals(spark, drop_folder),
        landing_zone.releases,
        load_batch,
        "append",
        interval,
    )


def status_transitions(new_rows_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return rows whose ``status`` differs from the encounter's previous row in the batch or stored state."""
    with_previous_df = with_previous(
        state_df.withColumn("is_new", F.lit(False)).unionByName(
            new_rows_df.withColumn("is_new", F.lit(True))
        ),
        ["csn"],
        ["is_new", *LINE_ORDER],
        ["status", "drop_date"],
        HotKeys(new_rows_df, ["csn"]).split_by(F.struct("is_new", line_block())),
    )
    status_changed = all_not_null("previous") & ~F.col("status").eqNullSafe(
        F.col("previous.status")
    )
    return with_previous_df.filter(status_changed).select(
        "file_name",
        "line_no",
        "csn",
        F.col("previous.status").alias("old_status"),
        F.col("status").alias("new_status"),
        F.col("previous.drop_date").alias("previous_drop_date"),
        "drop_date",
    )


def start_status_transitions(
    feed_df: DataFrame, releases: Releases, interval: str | None = None
) -> StreamingQuery:
    """Append an event for every status change in a stream of complete files, ordered oldest first.

    The events and each encounter's latest status are published in one release, so they stay consistent.
    The status table is partitioned by appointment month, because the files resend a window of months.
    Rows with no appointment time are hash-partitioned by CSN prefix, which keeps adjacent IDs together.
    Otherwise every batch would rewrite all of them.
    """
    csn_prefix = F.left(F.col("csn"), F.length("csn") - 3)
    undated_partition = F.concat(
        F.lit("undated-"), F.pmod(F.hash(csn_prefix), _UNDATED_PARTITION_COUNT)
    )
    partition_expr = F.coalesce(F.col("month").cast("string"), undated_partition)

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        new_rows_df = materialize(batch_df, releases.spark)
        state_df = read_rows_by_key(release, "last_status", new_rows_df, "csn")
        release.append("transitions", status_transitions(new_rows_df, state_df))
        latest_df = last_per_key(new_rows_df, ["csn"], [*LINE_ORDER, "status", "month"])
        replace_rows(release, "last_status", state_df, latest_df, "csn", partition_expr)

    statuses_df = get_cleaned_feed_rows(
        feed_df, ["csn", "appt_status", "appt_time"]
    ).select(
        "csn",
        *LINE_ORDER,
        normalize_text("appt_status").alias("status"),
        truncate_to_month("appt_time").alias("month")
    )
    return publish_batches(statuses_df, releases, write_batch, "append", interval)


def read_status_transitions(releases: Releases) -> DataFrame:
    """Return all status transition events published so far."""
    return releases.latest("transitions")


def run_stream_appointment_files(
    spark: SparkSession,
    warehouse: str,
    drop_folder: str,
    output: str | None = None,
    interval: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Watch the drop folder and merge each new file into the landing table."""
    landing_zone = LandingZone.open(spark, warehouse, output, encoding)
    start_appointment_files(drop_folder, landing_zone, interval).awaitTermination()
    return landing_zone.landing()


def run_stream_status_transitions(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an event whenever a newly archived file changes an appointment's status."""
    releases = Releases.open(spark, output, "status_transitions")
    feed_df = stream_table(spark, warehouse, "appointment_feed", split_backlog=False)
    start_status_transitions(feed_df, releases, interval).awaitTermination()
    return read_status_transitions(releases)
