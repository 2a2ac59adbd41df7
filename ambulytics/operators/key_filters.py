"""Cheap pre-filters that drop most non-matching rows before an exact join.

Both filters are bounded in size and have no false negatives, so they affect a join's cost but never its
result. Range filters are pushed down to the file scan and suit tables roughly clustered by key.
A Bloom filter works for any data layout, but only reduces the shuffle and downstream work.
"""

import math
import operator
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from ambulytics.functions.columns import ColumnLike, all_not_null, as_column

# With many more ranges, the generated code for filtering a wide row is too large for the JVM to compile.
MAX_RANGES = 24
MAX_FILTER_BYTES = 32 * 1024**2

_MAX_PREFIX_BUCKETS = 2_048
_MAX_PREFIX_LENGTH = 24

_KEYS_PER_WORD = 5
_MAX_KEYS_PER_WORD = 16
_BITS_PER_KEY = 3
_WORDS_PER_ROW = 16
_ESTIMATED_BYTES_PER_KEY = 12

Key = str | int


def compute_key_ranges(
    batch: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> list[tuple[Key, Key]]:
    """Return up to ``max_ranges`` inclusive ranges that cover the batch's keys and skip the widest gaps.

    Keys must be strings or integers. They are bucketed by the longest prefix that yields at most about
    ``_MAX_PREFIX_BUCKETS`` buckets, and only each bucket's min and max are collected. An outlier, such as
    one old key among recent ones, therefore gets its own range.
    """
    keys = batch.select(key).filter(all_not_null(key))
    prefixes = _key_prefixes(batch, key)
    if not prefixes:
        raise TypeError(
            f"{key} must be plain text or a whole number, not {keys.dtypes[0][1]}"
        )
    bucket_counts = (
        keys.select(F.posexplode(F.array(*prefixes)).alias("length", "cell"))
        .groupBy("length")
        .agg(F.approx_count_distinct("cell", rsd=0.2))
    )
    valid_lengths = [
        length
        for length, n_buckets in bucket_counts.collect()
        if n_buckets <= _MAX_PREFIX_BUCKETS
    ]
    if not valid_lengths:
        return []
    bounds = keys.groupBy(prefixes[max(valid_lengths)]).agg(F.min(key), F.max(key))
    return merge_nearest_ranges(
        sorted((lower, upper) for _, lower, upper in bounds.collect()), max_ranges
    )


def merge_nearest_ranges(
    ranges: list[tuple[Key, Key]], count: int
) -> list[tuple[Key, Key]]:
    """Merge sorted ranges across their smallest gaps until at most ``count`` ranges remain."""
    ordinals = _keys_to_ordinals([bound for bounds in ranges for bound in bounds])
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ordinals[2 * i - 1] - ordinals[2 * i]
    )
    starts = sorted([0, *indices_by_gap[: count - 1]])
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip(starts, [*starts[1:], len(ranges)])
    ]


def within_ranges_of(batch: DataFrame, key: str) -> Column:
    """Return a predicate that is true where ``key`` falls in one of the batch's key ranges.

    For key types that ``compute_key_ranges`` does not support, every non-null key passes.
    """
    if not _key_prefixes(batch, key):
        return all_not_null(key)
    predicates = [
        F.col(key).between(lower, upper)
        for lower, upper in compute_key_ranges(batch, key)
    ]
    return reduce(operator.or_, predicates, F.lit(False))


def exceeds_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size exceeds the auto-broadcast threshold.

    Below the threshold, shuffling the rows is faster than building a filter.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) > sql_conf.autoBroadcastJoinThreshold()


def might_be_in(
    keys: DataFrame, value: ColumnLike, n_keys: int | None = None
) -> Column:
    """Return a Bloom filter predicate that tests whether ``value`` is in the single column of ``keys``.

    The false positive rate is a few percent. The filter is a scalar subquery, so it is evaluated lazily.
    It is sized for ``n_keys``, which defaults to an estimate based on file size. If there are too many
    keys for a selective filter within ``MAX_FILTER_BYTES``, no filter is built and all values pass.
    """
    (field,) = keys.schema
    n_keys = (
        _estimate_size_bytes(keys) // _ESTIMATED_BYTES_PER_KEY
        if n_keys is None
        else n_keys
    )
    n_rows = math.ceil(
        min(1 + n_keys / _KEYS_PER_WORD, MAX_FILTER_BYTES / 8) / _WORDS_PER_ROW
    )
    n_words = n_rows * _WORDS_PER_ROW
    if n_keys > _MAX_KEYS_PER_WORD * n_words:
        return F.lit(True)

    word_index, mask = _bloom_word_and_mask(keys[0], n_words)
    word_aggs = [
        f"bit_or(if(word % {_WORDS_PER_ROW} = {offset}, bits, 0))"
        for offset in range(_WORDS_PER_ROW)
    ]
    zero_rows = keys.sparkSession.range(0, n_words, _WORDS_PER_ROW, 1).withColumn(
        "bits", F.lit(0)
    )
    bloom_filter = (
        keys.select(word_index.alias("word"), mask.alias("bits"))
        .union(zero_rows)
        .groupBy(F.expr(f"word div {_WORDS_PER_ROW} AS row"))
        .agg(F.expr(f"array({', '.join(word_aggs)}) AS words"))
        .agg(F.flatten(F.sort_array(F.collect_list(F.struct("row", "words")))["words"]))
        .scalar()
    )
    word_index, mask = _bloom_word_and_mask(
        as_column(value).cast(field.dataType), n_words
    )
    return (
        F.bitwise_not(F.get(bloom_filter, word_index.cast("int"))).bitwiseAND(mask) == 0
    )


def _key_prefixes(batch: DataFrame, key: str) -> list[Column]:
    """Return key prefixes from shortest to the full key, or an empty list for unsupported types."""
    data_type = batch.schema[key].dataType
    if isinstance(data_type, IntegralType):
        return [
            F.shiftright(F.col(key).cast("long"), shift) for shift in range(63, -1, -3)
        ]
    if data_type != StringType():
        return []
    return [
        *[F.substring(key, 1, length) for length in range(_MAX_PREFIX_LENGTH)],
        F.col(key),
    ]


def _keys_to_ordinals(keys: list[Key]) -> list[int]:
    """Map keys to integers, preserving their order.

    Strings are encoded as mixed-radix numbers whose digits are the characters seen at each position.
    """
    if not isinstance(keys[0], str):
        return keys
    ordinals = [0] * len(keys)
    for chars in zip_longest(
        *[key[: 2 * _MAX_PREFIX_LENGTH] for key in keys], fillvalue=""
    ):
        digits = {char: digit for digit, char in enumerate(sorted(set(chars)))}
        ordinals = [
            ordinal * len(digits) + digits[char]
            for ordinal, char in zip(ordinals, chars)
        ]
    return ordinals


def _bloom_word_and_mask(value: Column, n_words: int) -> tuple[Column, Column]:
    """Return a value's word index in the Bloom filter and its bitmask within that word."""
    hashed = F.xxhash64(value)
    one = F.lit(1).cast("long")
    mask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftright(hashed, 58 - 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    return F.pmod(hashed, F.lit(n_words)), mask


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
