"""Mitigate data skew by spreading a hot key, such as a shared walk-in record, across tasks.

Most jobs avoid skew by aggregating before they join. These operators are for jobs that must keep
individual rows. They only affect partitioning, never the result.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike, as_column

HOT_ROWS_SETTING = "spark.ambulytics.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000

_NUM_HASH_BUCKETS = 16_384
_HOT_KEY_SKEW_FACTOR = 4
_SPLITS_PER_TASK = 8
_NUM_SALTS = 4_096
_COPIES_PER_CHUNK = 10_000


class HotKeys:
    """Detect and split the keys that have too many rows for a single task.

    The constructor runs one lightweight job that counts rows per hash bucket. The bucket count is
    fixed, which bounds both that job's shuffle and its result. The few normal keys that share a
    bucket with a hot key are split too, which is harmless. Each hot key is divided into splits of
    about ``HOT_ROWS_SETTING`` rows, capped at several splits per shuffle partition.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._bucket = F.pmod(
            F.xxhash64(*[F.col(key).cast("string") for key in keys]), _NUM_HASH_BUCKETS
        )
        spark = df.sparkSession
        row_limit = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
        large_buckets = (
            df.groupBy(self._bucket)
            .count()
            .filter(F.col("count") > row_limit)
            .collect()
        )
        hot_threshold = max(
            row_limit,
            _HOT_KEY_SKEW_FACTOR
            * sum(size for _, size in large_buckets)
            / _NUM_HASH_BUCKETS,
        )
        self._buckets_by_pieces: dict[int, list[int]] = defaultdict(list)
        for bucket, size in large_buckets:
            if size > hot_threshold:
                n_splits = min(
                    size / row_limit, _SPLITS_PER_TASK * _get_shuffle_partitions(spark)
                )
                self._buckets_by_pieces[2 ** math.ceil(math.log2(n_splits))].append(
                    bucket
                )

    def __bool__(self) -> bool:
        return bool(self._buckets_by_pieces)

    def split_by(self, block: ColumnLike) -> Column | None:
        """Return a column that is ``block`` for hot keys and null otherwise, or None if no key is hot."""
        return F.when(self._pieces() > 1, as_column(block)) if self else None

    def join(
        self, skewed_df: DataFrame, other_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``skewed_df``, which has the hot keys, to ``other_df``, which has few rows per key.

        Hot-key rows are salted, and their matches in ``other_df`` are replicated once per salt.
        ``how`` must be ``inner``, ``left``, ``right``, ``left_semi`` or ``left_anti``.
        """
        if how not in ("inner", "left", "right", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join cannot be salted")
        if how == "right":
            return self._right_join(skewed_df, other_df)
        if not self:
            return skewed_df.join(other_df, self._keys, how)
        # The row hash spreads rows within an input partition; the partition ID also spreads exact
        # duplicates across partitions. Unlike a random salt, both are deterministic on task retry.
        n_splits = self._pieces()
        salt = F.pmod(
            _row_hash(skewed_df).cast("long") + F.spark_partition_id(), n_splits
        ).cast("int")
        salted = skewed_df.withColumn("_salt", F.when(n_splits > 1, salt).otherwise(0))
        replicated = other_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_splits - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def _right_join(self, skewed_df: DataFrame, other_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: only ``skewed_df`` could be broadcast here, and Spark
        # underestimates the size of a wide table's key column.
        skewed_df = skewed_df.hint("merge")
        if not self:
            return skewed_df.join(other_df, self._keys, "right")
        unmatched = other_df.join(
            skewed_df.select(self._keys).distinct(), self._keys, "left_anti"
        )
        return self.join(skewed_df, other_df).unionByName(
            unmatched, allowMissingColumns=True
        )

    def _pieces(self) -> Column:
        tiers = self._buckets_by_pieces.items()
        return F.coalesce(
            *[
                F.when(self._bucket.isin(buckets), n_splits)
                for n_splits, buckets in tiers
            ],
            F.lit(1),
        )


def skew_join(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, detecting and salting the hot keys of ``skewed_df``. See ``HotKeys.join``."""
    return HotKeys(skewed_df, keys).join(skewed_df, other_df, how)


def salted_left_join(
    left_df: DataFrame, skewed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``left_df`` to ``skewed_df``, whose rows must be distinct, without detecting hot keys.

    Unlike ``skew_join``, this triggers no job at planning time, so it is suitable for views. Rows of
    ``skewed_df`` are salted by hash, and ``left_df`` is replicated only for the salts each key has.
    """
    salted = skewed_df.withColumn(
        "_slice", F.pmod(F.hash(*skewed_df.columns), _NUM_SALTS)
    )
    replicated = left_df.join(
        salted.select(*keys, "_slice").distinct(), list(keys), "left"
    )
    return replicated.join(salted, [*keys, "_slice"], "left").drop("_slice")


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin ahead of a step that multiplies rows, such as an explode.

    The partition count is explicit because AQE would otherwise coalesce the still-small partitions.
    """
    return df.repartition(_get_shuffle_partitions(df.sparkSession))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts across many tasks."""
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_left", F.explode(F.sequence(F.col(count_col), F.lit(1), -chunk_size))
    )
    return (
        repartition_evenly(chunks)
        .withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.least("_left", chunk_size)))
        )
        .drop(count_col, "_left", "_copy")
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search(r"map<|\bvariant\b", dtype)
    ]
    return F.hash(
        *[F.col("`" + name.replace("`", "``") + "`") for name in hashable_cols]
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
