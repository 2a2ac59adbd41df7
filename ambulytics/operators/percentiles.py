"""Exact, linearly interpolated percentiles computed from a histogram of the values.

A histogram is ``df.groupBy(*keys, value).count()``. It is partially aggregated before the shuffle, so
the cost depends on a group's number of distinct values rather than its row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike
from ambulytics.functions.windows import partition_total, running_sum
from ambulytics.operators.joins import null_safe_lookup

# Buckets are about 6% wide, so 1,400 of them cover the range of a 64-bit integer.
_BUCKETS_PER_LOG_UNIT = 16


def histogram_percentile(
    value: ColumnLike, fraction: float | Sequence[float] = 0.5
) -> Column:
    """Return a percentile aggregate over a histogram of low-cardinality values, such as day counts.

    Nulls are ignored. A single task holds all of a group's distinct values, so use
    ``compute_bucketed_percentiles`` for high-cardinality values.
    """
    return F.percentile(value, fraction, F.col("count"))


def compute_bucketed_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return one row per key that has non-null values, with one percentile column per fraction.

    Scales to high-cardinality values: counts per log-scale bucket identify the buckets that contain
    the target ranks, and only those buckets are sorted, each independently.
    """
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = histogram.filter(value.isNotNull()).withColumn("_band", bucket)
    positions = {
        name: (F.col("_total") - 1) * fraction for name, fraction in fractions.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("count"))

    rank_conditions = [
        contains_rank(round_fn(pos))
        for pos in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("count"))
        .withColumn("_below", running_sum("count", keys, ["_band"]) - F.col("count"))
        .withColumn("_total", partition_total("count", keys))
        .filter(F.greatest(*rank_conditions))
        .drop("count")
    )
    offset_in_bucket = running_sum("count", [*keys, "_band"], [value_col]) - F.col(
        "count"
    )
    ranked = (
        null_safe_lookup(bucketed, target_buckets, [*keys, "_band"])
        .filter(F.col("_total").isNotNull())
        .withColumn("_below", F.col("_below") + offset_in_bucket)
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(F.when(contains_rank(F.floor(position)), value))
        upper = F.max(F.when(contains_rank(F.ceil(position)), value))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*keys).agg(
        *[interpolate(pos).alias(name) for name, pos in positions.items()]
    )
