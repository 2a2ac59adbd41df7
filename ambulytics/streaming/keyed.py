"""Upsert into a published table with one row per key, rewriting only the partitions a batch affects."""

from pyspark.sql import Column, DataFrame

from ambulytics.operators.joins import filter_by_batch_keys
from ambulytics.sources.releases import (
    Release,
    rebalance_by_partition,
    collect_partition_names,
)
from ambulytics.sources.scratch import materialize


def read_rows_by_key(
    release: Release, table: str, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the table's rows for the keys in ``batch_df``, which must have the table's columns."""
    if not release.holds(table):
        return batch_df.limit(0)
    return materialize(filter_by_batch_keys(release.read(table), batch_df, [key]))


def replace_rows(
    release: Release,
    table: str,
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    partition_by: Column,
) -> None:
    """Replace ``old_df``, as returned by ``read_rows_by_key``, with ``new_df``.

    Partitions with no rows in either DataFrame are not read.
    """
    output_df = rebalance_by_partition(new_df, partition_by)
    affected_partitions = None
    if release.holds(table):
        affected_partitions = collect_partition_names(
            old_df.unionByName(new_df), partition_by
        )
        output_df = output_df.unionByName(
            release.read(table, affected_partitions).join(old_df, key, "left_anti")
        )
    release.write(table, output_df, partition_by, affected_partitions, order=[key])
