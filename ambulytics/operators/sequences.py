"""Ordered per-key window operations that avoid sorting a hot key in a single task.

``block`` comes from ``HotKeys.split_by``. It splits a hot key's rows into contiguous ranges, such as
days, so it must be non-decreasing in ``order``. Blocks are processed in parallel and then combined
using one summary row per block. Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike, as_column, default_if_null
from ambulytics.functions.windows import running_sum


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    block: Column | None,
) -> DataFrame:
    """Add ``previous``, a struct of the previous row's ``value_cols``, or null on a key's first row."""
    value = F.struct(*value_cols)
    if block is None:
        return df.withColumn("previous", _lag(value, keys, order))
    partition_cols = [*keys, "_block"]
    blocked_df = df.withColumn("_block", block)
    previous_block_values = (
        blocked_df.filter(F.col("_block").isNotNull())
        .groupBy(*partition_cols)
        .agg(F.max_by(value, F.struct(*order)).alias("_tail"))
        .select(*partition_cols, _lag("_tail", keys, ["_block"]).alias("_handed_over"))
    )
    return (
        blocked_df.withColumn("previous", _lag(value, partition_cols, order))
        .join(previous_block_values, partition_cols, "left")
        .select(*df.columns, F.coalesce("previous", "_handed_over").alias("previous"))
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    weight: ColumnLike,
    block: Column | None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row (gaps and islands).

    The comparison is null-safe. The output has the keys, the values, a 1-based ``run_no`` and
    ``run_weight``, the sum of ``weight``. ``run_start``, ``run_end`` and ``next_run_start`` come from
    the first ``order`` column, which must not be null.
    """
    partition_cols = list(keys)
    if block is not None:
        df = df.withColumn("_block", block)
        partition_cols = [*keys, "_block"]
    value = F.struct(*value_cols)
    numbered_df = df.withColumns(
        {
            "_opens": (~value.eqNullSafe(_lag(value, partition_cols, order))).cast(
                "int"
            ),
            "run_start": F.col(order[0]),
            "run_end": F.col(order[0]),
            "run_weight": as_column(weight),
            "next_run_start": F.lead(order[0]).over(
                Window.partitionBy(*partition_cols).orderBy(*order)
            ),
        }
    ).withColumn("run_no", running_sum("_opens", partition_cols, order))
    runs = _merge_run_parts(numbered_df, [*partition_cols, *value_cols])
    if block is not None:
        runs = _merge_run_parts(
            _renumber_runs_across_blocks(runs, keys, value), [*keys, *value_cols]
        )
    return runs


def pair_first_in_first_out(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_opening: Column,
    block: Column | None,
) -> DataFrame:
    """Add ``pair_no``, matching each closing row to the earliest preceding row that is still open (FIFO).

    Rows that satisfy ``is_opening`` are numbered from 1. All others are closing rows, which get null if
    nothing is open. The number of unmatched closing rows so far equals how far the running minimum of
    the balance is below 0.
    """
    partition_cols = list(keys) if block is None else [*keys, "_block"]
    events = df if block is None else df.withColumn("_block", block)
    events = events.withColumns(
        {
            "_opens": is_opening.cast("long"),
            "_step": F.when(is_opening, 1).otherwise(-1),
        }
    )
    events = events.withColumns(
        {
            "_opened": running_sum("_opens", partition_cols, order),
            "_balance": running_sum("_step", partition_cols, order),
        }
    ).withColumn(
        "_lowest", F.min("_balance").over(_preceding_rows_window(partition_cols, order))
    )
    n_opened, balance, min_balance = map(F.col, ("_opened", "_balance", "_lowest"))
    if block is not None:
        events = events.join(
            _compute_block_opening_balances(events, keys), partition_cols, "left"
        )
        opening_balance = default_if_null("_balance_before")
        n_opened = n_opened + default_if_null("_opened_before")
        balance = balance + opening_balance
        min_balance = F.least(min_balance + opening_balance, "_lowest_before")
    n_unmatched = -F.least(min_balance, F.lit(0))
    pair_no = F.when(is_opening, n_opened).when(
        balance >= -n_unmatched, n_opened - balance - n_unmatched
    )
    return events.select(*df.columns, pair_no.alias("pair_no"))


def _compute_block_opening_balances(
    events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    preceding_blocks = _preceding_rows_window(keys, ["_block"])
    return (
        events.filter(F.col("_block").isNotNull())
        .groupBy(*keys, "_block")
        .agg(
            *[F.sum(name).alias(name) for name in ("_opens", "_step")],
            F.min("_balance").alias("_dip"),
        )
        .withColumn(
            "_balance_before", default_if_null(F.sum("_step").over(preceding_blocks))
        )
        .select(
            *keys,
            "_block",
            "_balance_before",
            F.sum("_opens").over(preceding_blocks).alias("_opened_before"),
            F.min(F.col("_balance_before") + F.col("_dip"))
            .over(preceding_blocks)
            .alias("_lowest_before"),
        )
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _lag(value: ColumnLike, keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))


def _merge_run_parts(parts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge consecutive partial runs that share a run number into one row."""
    has_next_run = F.bool_and(F.col("next_run_start").isNotNull())
    return parts.groupBy(*group_cols, "run_no").agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("run_weight").alias("run_weight"),
        F.when(has_next_run, F.max("next_run_start")).alias("next_run_start"),
    )


def _renumber_runs_across_blocks(
    runs: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Renumber runs per key instead of per block. A run that spans a block boundary gets one number."""
    partition_cols = [*keys, "_block"]
    block_summaries = (
        runs.filter(F.col("_block").isNotNull())
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("_runs"),
            F.min("run_start").alias("_start"),
            F.min_by(value, "run_no").alias("_head"),
            F.max_by(value, "run_no").alias("_tail"),
        )
        .withColumn(
            "_continues", F.col("_head").eqNullSafe(_lag("_tail", keys, ["_block"]))
        )
    )
    cumulative_runs = running_sum(
        F.col("_runs") - F.col("_continues").cast("int"), keys, ["_block"]
    )
    block_offsets = block_summaries.select(
        *partition_cols,
        (cumulative_runs - F.col("_runs")).alias("_offset"),
        F.lead("_start")
        .over(Window.partitionBy(*keys).orderBy("_block"))
        .alias("_next_start"),
    )
    return runs.join(block_offsets, partition_cols, "left").withColumns(
        {
            "run_no": F.col("run_no") + default_if_null("_offset"),
            "next_run_start": F.coalesce("next_run_start", "_next_start"),
        }
    )
