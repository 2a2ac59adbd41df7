"""Upsert and change capture as pure functions that return a DataFrame and write nothing.

Only target rows that pass ``key_filter`` are joined. The filter defaults to ``within_ranges_of`` on the
source's first key column; callers that have already computed it can pass it in.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.operators.key_filters import within_ranges_of
from ambulytics.operators.skew import HotKeys, skew_join

INSERT = "INSERT"
UPDATE = "UPDATE"


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    key_filter: Column | None = None,
    filtered_target: DataFrame | None = None,
) -> DataFrame:
    """Overwrite matched target rows with source values, including nulls, and insert unmatched source rows.

    The source must have one row per key. No rows are deleted: duplicate keys in the target are each
    overwritten, and null keys never match.

    A caller that has already scanned the target can pass ``filtered_target``: every row that passes
    ``key_filter``, with all columns. The target is then scanned only once, for the remaining rows.
    """
    key_filter = within_ranges_of(source, keys[0]) if key_filter is None else key_filter
    candidates = (
        target.filter(key_filter) if filtered_target is None else filtered_target
    )
    non_candidates = target.filter(~key_filter | F.isnull(keys[0]))
    hot_keys = HotKeys(candidates, keys)
    unmatched = hot_keys.join(candidates, source.select(*keys), "left_anti")
    upserted = hot_keys.join(candidates.select(*keys), source, "right")
    return non_candidates.unionByName(unmatched).unionByName(upserted)


def compute_merge_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    batch_col: str,
    tracked_cols: Sequence[str],
    key_filter: Column | None = None,
) -> DataFrame:
    """Return the change log of upserting the source's batches in order.

    Each source row appears once per row it writes. ``action`` is an update if the key already exists
    at that point, even when no value changes. ``before`` and ``after`` are structs of ``tracked_cols``.
    Each batch must have one row per key.
    """
    candidates = target.filter(
        within_ranges_of(source, keys[0]) if key_filter is None else key_filter
    )
    tracked_values = F.struct(*tracked_cols)
    incoming = source.withColumn("after", tracked_values).withColumn(
        "_sent_before",
        F.lag("after").over(Window.partitionBy(*keys).orderBy(batch_col)),
    )
    return (
        skew_join(
            candidates.select(*keys, tracked_values.alias("_stored")),
            incoming,
            keys,
            "right",
        )
        .withColumn("before", F.coalesce("_sent_before", "_stored"))
        .withColumn("action", F.when(F.isnull("before"), INSERT).otherwise(UPDATE))
        .drop("_sent_before", "_stored")
    )
