"""Lookup joins, existence checks and semi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.operators.key_filters import within_ranges_of


def null_safe_lookup(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join with null-safe key equality, matching how ``groupBy`` treats null keys."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(other.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def flag_exists(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows whose keys exist in ``other``. Duplicate keys in ``other`` do not cause fan-out."""
    existing_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return df.join(existing_keys, list(keys), "left").fillna({flag_col: False})


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large stored table whose keys appear in ``batch``.

    A few range predicates covering the batch's values of the first key are pushed down to the scan.
    If the table is roughly clustered by that key, most other data is skipped.
    """
    pruned = table.filter(within_ranges_of(batch, keys[0]))
    return pruned.join(batch, list(keys), "left_semi").select(table.columns)
