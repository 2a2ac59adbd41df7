"""Interval totals and unions, computed from endpoints instead of exploding to one row per day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike, all_not_null, as_column
from ambulytics.functions.dates import truncate_to_day
from ambulytics.functions.windows import running_sum
from ambulytics.operators.skew import skew_join

Span = tuple[ColumnLike, ColumnLike, ColumnLike]


def sum_open_intervals(
    df: DataFrame,
    keys: Sequence[str],
    point_col: str,
    min_point: Column,
    max_point: Column,
    **spans: Span,
) -> DataFrame:
    """Sum the weights of the active intervals per key and point from ``min_point`` to ``max_point``.

    Points are dates or integers. Each keyword maps an output column name to the ``(start, end,
    weight)`` of the interval that each row contributes. Both endpoints are inclusive, and intervals
    that are reversed or have a null endpoint are ignored. Points where all totals are 0 are omitted.

    This is a sweep line: each interval emits +weight at its start and -weight after its end. The deltas
    are aggregated before the shuffle, so a key's running total sorts at most one row per point.
    """
    boundary_events = []
    for name, span in spans.items():
        start, end, weight = map(as_column, span)
        for position, delta in ((start, weight), (end + 1, -weight)):
            deltas = [
                (delta if output_col == name else F.lit(0)).cast("long")
                for output_col in spans
            ]
            fields = [
                column.alias(output_col) for column, output_col in zip(deltas, spans)
            ]
            boundary_events.append(
                F.struct(F.when(start <= end, position).alias("_at"), *fields)
            )
    next_boundary = F.lead("_at").over(Window.partitionBy(*keys).orderBy("_at"))
    running_totals = (
        df.select(*keys, F.inline(F.array(*boundary_events)))
        .filter(F.col("_at").isNotNull())
        .groupBy(*keys, "_at")
        .agg(*[F.sum(name).alias(name) for name in spans])
        .select(
            *keys,
            "_at",
            next_boundary.alias("_next"),
            *[running_sum(name, keys, ["_at"]).alias(name) for name in spans],
        )
    )
    has_nonzero_total = F.greatest(F.lit(False), *[F.col(name) != 0 for name in spans])
    return (
        running_totals.withColumn("_from", F.greatest("_at", min_point))
        .withColumn("_to", F.least(F.col("_next") - 1, max_point))
        .filter(has_nonzero_total & (F.col("_from") <= F.col("_to")))
        .select(*keys, F.explode(F.sequence("_from", "_to")).alias(point_col), *spans)
    )


def merge_spans(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    weight_col: str,
    max_gap_days: int,
) -> DataFrame:
    """Merge each key's date spans that are at most ``max_gap_days`` apart, summing ``weight_col``.

    Spans with the same start date are merged first, so a window partition has at most one row per day.
    """
    aggregations = [F.max(end_col).alias(end_col), F.sum(weight_col).alias(weight_col)]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(start_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        F.datediff(start_col, F.max(end_col).over(preceding)) <= max_gap_days
    )
    return (
        df.groupBy(*keys, start_col)
        .agg(*aggregations)
        .withColumn("_opens", F.when(is_within_gap, 0).otherwise(1))
        .withColumn("_union", running_sum("_opens", keys, [start_col]))
        .groupBy(*keys, "_union")
        .agg(F.min(start_col).alias(start_col), *aggregations)
        .drop("_union")
    )


def join_overlapping_spans(
    spans: DataFrame, other_spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each span to the overlapping ``other_spans`` with the same key, adding their extra columns.

    Both inputs have timezone-naive ``start`` and ``end`` timestamps, with ``end`` exclusive. The join
    uses hourly bins and avoids duplicates by keeping a pair only in the bin where its overlap starts.
    """

    def epoch_hour(timestamp: Column) -> Column:
        return 24 * F.unix_date(truncate_to_day(timestamp)) + F.hour(timestamp)

    def explode_hours(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_hour",
            F.explode(F.sequence(epoch_hour(df["start"]), epoch_hour(df["end"]))),
        )

    other_hourly = explode_hours(other_spans).withColumnsRenamed(
        {"start": "_start", "end": "_end"}
    )
    overlap_start = F.greatest("start", "_start")
    return (
        skew_join(other_hourly, explode_hours(spans), [*keys, "_hour"])
        .filter(
            (overlap_start < F.least("end", "_end"))
            & (epoch_hour(overlap_start) == F.col("_hour"))
        )
        .drop("_hour", "_start", "_end")
    )


def find_uncovered_ranges(
    ranges: DataFrame, keys: Sequence[str], max_point: int
) -> DataFrame:
    """Return the gaps in each key's integer ranges between 0 and ``max_point``.

    Ranges run from ``first`` to ``last``, inclusive. Each key must have a range whose ``first`` is 0,
    which may be an empty range ending at -1.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    covered_through = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    gap_end = F.least(F.lead("first").over(window) - 1, F.lit(max_point))
    gaps = ranges.select(
        *keys, (covered_through + 1).alias("first"), gap_end.alias("last")
    )
    return gaps.filter(F.col("first") <= F.col("last"))


def find_smallest_covering_values(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    point_col: str,
    value_col: str,
    count: int,
    max_point: int,
) -> DataFrame:
    """Return ``least``, the ``count`` smallest distinct values of the ranges covering each key and point.

    Points are integers from 0 to ``max_point``, and ranges run from ``first`` to ``last``. An open-ended
    range, one that reaches ``max_point``, is emitted once at its first point and carried forward. Other
    ranges are split into aligned blocks as in a segment tree, at most two per size, and each block is
    exploded to its points. Blocks and first points keep only their smallest values, so ``max_point``
    bounds the number of rows sorted per key.
    """
    levels = F.when(
        F.col("last") < max_point, F.sequence(F.lit(0), F.lit(max_point.bit_length()))
    )
    is_open_ended = F.isnull("_level")
    lower = -F.expr("shiftright(-first, _level)")
    upper = F.expr("shiftright(last + 1, _level)")
    boundary_blocks = F.array(
        F.when(lower % 2 == 1, lower), F.when(upper % 2 == 1, upper - 1)
    )
    block_points = F.expr(
        "sequence(shiftleft(_block, _level), shiftleft(_block + 1, _level) - 1)"
    )
    block_keys = [*keys, "_level", "_block"]
    range_rows = (
        ranges.filter(all_not_null(*keys, "last"))
        .withColumn("_level", F.explode_outer(levels))
        .withColumn(
            "_block",
            F.explode(
                F.when(is_open_ended, F.array("first")).when(
                    lower < upper, boundary_blocks
                )
            ),
        )
        .filter(F.col("_block").isNotNull())
        .withColumn(
            "_rank",
            F.dense_rank().over(Window.partitionBy(block_keys).orderBy(value_col)),
        )
        .filter(F.col("_rank") <= count)
        .groupBy(block_keys)
        .agg(F.collect_set(value_col).alias("_values"))
        .withColumn("_onward", F.explode_outer(F.when(is_open_ended, F.col("_values"))))
        .withColumn(
            point_col,
            F.explode(F.when(is_open_ended, F.array("_block")).otherwise(block_points)),
        )
        .select(
            *keys,
            point_col,
            "_onward",
            F.when(~is_open_ended, F.col("_values")).alias("_here"),
        )
    )
    query_rows = points.select(*keys, point_col, F.lit(True).alias("_asked"))
    combined = range_rows.unionByName(query_rows, allowMissingColumns=True)

    # Query rows sort after range rows at the same point. Each slot holds a running minimum and passes the
    # greater of that minimum and the incoming value to the next slot.
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(point_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_value = F.col("_onward")
    slots = [f"_place_{n}" for n in range(count)]
    for slot in slots:
        combined = combined.withColumn(slot, F.min(carried_value).over(preceding))
        combined = combined.withColumn(
            "_onward",
            F.when(carried_value != F.col(slot), F.greatest(carried_value, slot)),
        )

    point_window = Window.partitionBy(*keys, point_col).orderBy("_asked")
    full_point_window = point_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_values = F.flatten(F.collect_list("_here").over(full_point_window))
    covering_values = F.array_union(block_values, F.array_compact(F.array(*slots)))
    return (
        combined.withColumns(
            {"_met": covering_values, "_repeats": F.lag("_asked").over(point_window)}
        )
        .filter(F.col("_asked") & F.isnull("_repeats"))
        .select(
            *keys, point_col, F.slice(F.sort_array("_met"), 1, count).alias("least")
        )
    )
