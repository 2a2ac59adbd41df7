"""Shard documents along a Hilbert curve, so that filters on any of several columns can skip files.

A lexicographic sort only enables data skipping on the leading column. Contiguous ranges of a Hilbert
curve preserve locality in all dimensions, so each shard covers a narrow range of every column.
"""

from collections.abc import Mapping
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambulytics.llm.documents import to_keyed_rows, row_key, text_or_empty
from ambulytics.llm.ordering import with_offsets
from ambulytics.llm.workers import apply_chunked_udf
from ambulytics.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 8


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    dimensions: Mapping[str, Column],
    balance_by: Literal["rows", "bytes"] = "rows",
    bits: int = 8,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, ordered by ``curve_index``.

    Each dimension is quantized into 2 ** ``bits`` roughly equal-frequency cells, so strings work as
    well as numbers and outliers waste no cells. Nulls go to the first cell. When balancing by ``rows``,
    row counts differ by at most one; by ``bytes``, each shard's ``size`` is within one document of
    the mean. Rows within a cell are ordered by checksum, and a cell that is too large for one shard
    continues in the next. Identical texts are therefore adjacent only if their dimensions match, and
    may still land in different shards. ``point`` holds the dimension values.

    A null text has the size and checksum of an empty string. Duplicate rows get separate slots. With
    fewer rows than shards, some shards stay empty. Empty input gives an empty result.
    """
    if n_shards < 1 or balance_by not in ("rows", "bytes"):
        raise ValueError(
            "sharding needs at least one shard and the law 'rows' or 'bytes'"
        )
    if not 0 < bits * len(dimensions) < 64 or bits > 12:
        raise ValueError(
            "the curve takes 1 to 12 bits per dimension and at most 63 in all"
        )
    points = materialize(
        docs.select(
            row_key(docs).alias("key"),
            "doc_id",
            (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
                "size"
            ),
            F.crc32(text_or_empty()).alias("text_crc32"),
            F.struct(*[value.alias(name) for name, value in dimensions.items()]).alias(
                "point"
            ),
        )
    )
    cells = F.array(*_quantize_dimensions(points, list(dimensions), 2**bits))
    index = apply_chunked_udf(
        docs.sparkSession, partial(_index, bits=bits), "long", cells=cells
    )
    weighted = points.withColumns(
        {
            "curve_index": index,
            "weight": F.col("size") if balance_by == "bytes" else F.lit(1),
        }
    )
    sort_cols = ["curve_index", "text_crc32", "key"]
    # Assign each row by the midpoint of its weight range. Cast to decimal to avoid overflow.
    shard = F.expr(
        f"cast(2 * offset + weight AS decimal(20, 0)) * {n_shards} div (2 * total)"
    )
    sharded = with_offsets(weighted, [], sort_cols, "weight").select(
        *points.columns,
        "curve_index",
        shard.cast("int").alias("shard"),
        F.col("offset").alias("along"),
        F.lit(1).alias("one"),
    )
    slots = with_offsets(sharded, ["shard"], ["along"], "one")
    return slots.withColumnRenamed("offset", "slot").drop("along", "one", "total")


def compute_shard_bounds(assignments: DataFrame) -> DataFrame:
    """Return each shard's row count, size, and per-dimension ``min_`` and ``max_`` for file pruning."""
    bounds = [
        agg_fn(F.col("point")[name]).alias(f"{agg_fn.__name__}_{name}")
        for name in assignments.schema["point"].dataType.names
        for agg_fn in (F.min, F.max)
    ]
    totals = F.count("*").alias("n_rows"), F.sum("size").alias("size")
    return assignments.groupBy("shard").agg(*totals, *bounds)


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write each shard as one Parquet file sorted by slot, under the new directory ``path``.

    Choose the number of shards so that each file has a reasonable size.
    """
    slots = assignments.select("key", "shard", "slot")
    (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(slots, "key")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .select(F.col("row").dropFields("shard").alias("row"), "shard")
        .select("row.*", "shard")
        .write.partitionBy("shard")
        .parquet(path)
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of coordinates using Skilling's transform."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaved level by level, the bits form the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _index(piece: pa.RecordBatch, bits: int) -> pa.Array:
    cells = piece["cells"].flatten().to_numpy().reshape(piece.num_rows, -1)
    return pa.array(hilbert_index(cells, bits))


def _quantize_dimensions(
    points: DataFrame, names: list[str], n_cells: int
) -> list[Column]:
    """Return a cell index expression for each dimension, based on exact value counts.

    Only cell upper bounds are collected to the driver, so at most ``n_cells`` values per dimension.
    """
    values = [
        F.col("point")[name].alias(f"value_{axis}") for axis, name in enumerate(names)
    ]
    axes = points.select(values)
    counts = axes.groupingSets([[name] for name in axes.columns], *axes.columns).agg(
        F.grouping_id().alias("axis"), F.count("*").alias("count")
    )

    def rank_to_cell(rank: str) -> Column:
        return F.expr(f"({rank}) * {n_cells} div total")

    boundaries = (
        with_offsets(
            counts.dropna("all", subset=axes.columns), ["axis"], axes.columns, "count"
        )
        .filter(rank_to_cell("offset") < rank_to_cell("offset + count"))
        .select(
            *axes.columns, rank_to_cell("offset + count div 2").alias("cell"), "offset"
        )
        .collect()
    )
    boundaries.sort(key=lambda row: row.offset)
    return [
        _lookup_cell(
            F.col("point")[name], [(row[axis], row.cell) for row in boundaries]
        )
        for axis, name in enumerate(names)
    ]


def _lookup_cell(value: Column, boundaries: list[tuple]) -> Column:
    """Return the first cell whose upper bound is at least ``value``, or 0 for null."""
    boundaries = [(bound, cell) for bound, cell in boundaries if bound is not None]
    if not boundaries:
        return F.lit(0)
    upper_bounds, cells = map(list, zip(*boundaries))
    n_below = F.size(F.filter(F.lit(upper_bounds), lambda bound: bound < value))
    return F.when(value.isNull(), 0).otherwise(F.lit(cells)[n_below])
