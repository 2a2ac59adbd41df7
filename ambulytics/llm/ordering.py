"""Compute running totals over a whole table or a skewed group without moving it to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.sources.scratch import materialize, materialized


def with_offsets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight_col: str
) -> DataFrame:
    """Add each group's ``total`` weight and each row's exclusive prefix sum of weights as ``offset``.

    Rows are range-partitioned evenly, regardless of key skew or ties. Only the per-range subtotals of a
    group are combined in a single task. Rows that tie on ``order`` are ordered arbitrarily.
    """
    partitioned = _partition_by_range(df, keys, order)
    subtotals = partitioned.groupBy("_range").agg(F.sum(weight_col).alias("subtotal"))
    group_window = Window.partitionBy(*[f"_range.{key}" for key in keys])
    range_offsets = subtotals.select(
        "_range",
        (
            F.sum("subtotal").over(group_window.orderBy("_range")) - F.col("subtotal")
        ).alias("offset"),
        F.sum("subtotal").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        F.col("offset") + F.sum(weight_col).over(running_window) - F.col(weight_col)
    )
    return (
        partitioned.join(range_offsets, "_range")
        .withColumn("offset", offset)
        .drop("_range")
    )


@materialized
def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_range``, materializing it because Spark resamples the range bounds on every execution."""
    with_tiebreaker = materialize(
        df.withColumn("_tie", F.monotonically_increasing_id())
    )
    return (
        with_tiebreaker.repartitionByRange(*keys, *order, "_tie")
        .withColumn("_range", F.struct(F.spark_partition_id().alias("_number"), *keys))
        .drop("_tie")
    )
