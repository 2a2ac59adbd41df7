"""Run streaming queries with exactly-once micro-batch semantics.

No job here sets a watermark: rows arrive up to a year late and none may be dropped. Unbounded
state is therefore kept on disk, in RocksDB or in published tables.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ambulytics.functions.dates import truncate_to_month
from ambulytics.sources.filesystem import exists
from ambulytics.sources.releases import (
    Release,
    Releases,
    rebalance_by_partition,
    collect_partition_names,
)
from ambulytics.sources.scratch import materialize, scratch_scope

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Complete-mode results are small and need few state partitions, whereas update-mode
# queries keep a state row for every patient or encounter.
_SETTINGS_BY_OUTPUT_MODE = {
    "append": {},
    "complete": {"spark.sql.shuffle.partitions": "4"},
    "update": {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    },
}
_query_start_lock = Lock()


def publish_batches(
    stream_df: DataFrame,
    releases: Releases,
    write_batch: Callable[[DataFrame, Release], object],
    output_mode: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes each micro-batch as one release, using ``write_batch``.

    Release numbers track batch IDs. If the job fails after publishing but before Spark commits
    the batch, the batch is replayed to rebuild its state and is not published again.
    """
    if releases.last_number() > 0 and not exists(
        releases.spark, _get_checkpoint_path(releases)
    ):
        raise FileNotFoundError(
            f"cannot resume without the checkpoint {_get_checkpoint_path(releases)}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # An aggregation must be evaluated exactly once to commit its state, even during a replay.
        output_df = (
            batch_df
            if output_mode == "append"
            else materialize(batch_df, releases.spark)
        )
        if batch_id >= releases.last_number():
            with releases.draft() as release:
                write_batch(output_df, release)

    return start_stream(stream_df, releases, process_batch, output_mode, interval)


def start_stream(
    stream_df: DataFrame,
    releases: Releases,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointing to the releases folder.

    With a trigger ``interval`` such as ``"10 minutes"`` the query keeps running; otherwise it
    processes all available data and stops.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _query_start_lock, _override_settings(
        stream_df.sparkSession, _SETTINGS_BY_OUTPUT_MODE[output_mode]
    ):
        return (
            stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
            .outputMode(output_mode)
            .option("checkpointLocation", _get_checkpoint_path(releases))
            .trigger(**trigger)
            .start()
        )


def read_state(releases: Releases) -> DataFrame:
    """Read each group's ``key`` and ``value`` from the state store, as of the last committed batch."""
    return releases.spark.read.load(
        _get_checkpoint_path(releases), "statestore"
    ).select("key", "value")


def append_new_rows(
    batch_df: DataFrame, release: Release, table: str, date_col: str
) -> DataFrame:
    """Append the batch's distinct, previously unseen rows to ``table`` and return them.

    The table is partitioned by month. Duplicates are combined map-side, before the shuffle. As they
    share the same ``date_col`` value, the batch is only compared with stored rows for its own dates.
    """
    new_df = batch_df.distinct()
    if release.holds(table):
        new_df = new_df.subtract(
            read_rows_near_dates(release, table, date_col, batch_df.select(date_col))
        )
    return release.append(
        table,
        rebalance_by_partition(new_df, truncate_to_month(date_col)),
        truncate_to_month(date_col),
    )


def read_rows_near_dates(
    release: Release,
    table: str,
    date_col: str,
    dates_df: DataFrame,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Read the stored rows whose ``date_col`` is near a date in the single-column ``dates_df``.

    The window runs from ``before`` days before each date to ``after`` days after it, inclusive. Only
    the matching monthly partitions are scanned, however far apart they are. A semi join on the dates,
    which have low cardinality, keeps the other rows in those partitions out of the shuffle.
    """
    target_dates_df = materialize(
        dates_df.toDF("_day")
        .distinct()
        .withColumn("_shift", F.explode(F.sequence(F.lit(-before), F.lit(after))))
        .select(F.date_add("_day", "_shift").alias("_day"))
        .distinct()
    )
    stored_df = release.read(
        table, collect_partition_names(target_dates_df, truncate_to_month("_day"))
    )
    return stored_df.join(
        target_dates_df, F.col(date_col).eqNullSafe(F.col("_day")), "left_semi"
    )


def _get_checkpoint_path(releases: Releases) -> str:
    return f"{releases.folder}/checkpoint"


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query started in the meantime keeps its own copy."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
