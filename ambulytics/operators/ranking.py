"""Select and rank rows within groups of any size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike, as_column
from ambulytics.functions.windows import running_sum
from ambulytics.operators.joins import null_safe_lookup


class PackedSortKey:
    """Bit-pack fixed-width, non-negative integer fields into one long that sorts by each field in order.

    Spark uses a sort aggregate to find the minimum struct or string per key. For a numeric value it
    can use a hash aggregate with whole-stage code generation.
    """

    def __init__(self, **bits: int):
        total_bits = sum(bits.values())
        if total_bits > 63:
            raise ValueError("a packed order has at most 63 bits")
        self._bits = bits
        self._shifts = {
            name: total_bits - used_bits
            for name, used_bits in zip(bits, accumulate(bits.values()))
        }

    def pack(self, **counts: Column) -> Column:
        """Pack one value per field into a sort key."""
        return sum(
            F.shiftleft(counts[name].cast("long"), shift)
            for name, shift in self._shifts.items()
        )

    def unpack(self, packed: ColumnLike, name: str) -> Column:
        """Extract the named field from a packed sort key."""
        return (
            F.shiftright(as_column(packed), self._shifts[name]) % 2 ** self._bits[name]
        )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the key and ``order`` columns of each key's first row by ``order``, with nulls first.

    Partial aggregation reduces the data to one row per key and task before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return each key's last row by ``order``, with nulls sorting lowest. See ``first_per_key``."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    count: int,
    rank: str,
) -> DataFrame:
    """Return each key's first ``count`` rows by ``order``, with a 1-based row number in column ``rank``.

    Spark also applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= count)


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank: str
) -> DataFrame:
    """Add each row's descending rank within its key, as SQL ``RANK`` does. Null values get a null rank.

    Only each key's distinct values are sorted, not its rows.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    n_greater = running_sum("count", keys, [F.desc(value_col)]) - F.col("count")
    ranks = value_counts.select(
        *keys, value_col, (n_greater + 1).cast("int").alias(rank)
    )
    return null_safe_lookup(df, ranks, [*keys, value_col])
