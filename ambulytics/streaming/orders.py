"""Streaming aggregation of order set usage over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ambulytics.clinic import ORDER_TYPES, order_type_counts
from ambulytics.functions.columns import all_not_null
from ambulytics.sources.releases import Release, Releases
from ambulytics.sources.warehouse import stream_table
from ambulytics.streaming.batches import publish_batches


def start_order_set_counts(
    order_activations_df: DataFrame,
    releases: Releases,
    interval: str | None = None,
    window_weeks: int = 4,
) -> StreamingQuery:
    """Count orders per protocol and type in sliding windows of ``window_weeks`` weeks, starting each Monday.

    The stream counts each order once, in its week. The weekly totals are then rolled up into windows.
    """

    def write_batch(weekly_df: DataFrame, release: Release) -> None:
        window_start = F.date_sub("monday", 7 * F.col("weeks_back"))
        window_counts_df = (
            weekly_df.withColumn(
                "weeks_back", F.explode(F.lit(list(range(window_weeks))))
            )
            .groupBy(
                window_start.alias("window_start"),
                F.date_add(window_start, 7 * window_weeks).alias("window_end"),
                "protocol_name",
            )
            .agg(*[F.sum(name).alias(name) for name in ("order_rows", *ORDER_TYPES)])
        )
        release.write("order_set_counts", window_counts_df)

    weekly_counts_df = (
        order_activations_df.filter(all_not_null("order_date"))
        .groupBy(F.trunc("order_date", "week").alias("monday"), "protocol_name")
        .agg(F.count("*").alias("order_rows"), *order_type_counts())
    )
    return publish_batches(
        weekly_counts_df, releases, write_batch, "complete", interval
    )


def read_order_set_counts(releases: Releases) -> DataFrame:
    """Return the windowed counts as of the latest micro-batch."""
    return releases.latest("order_set_counts")


def run_stream_order_set_counts(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain order counts per protocol over sliding four-week windows."""
    releases = Releases.open(spark, output, "order_set_counts")
    orders_df = stream_table(spark, warehouse, "order_activations")
    start_order_set_counts(orders_df, releases, interval).awaitTermination()
    return read_order_set_counts(releases)
