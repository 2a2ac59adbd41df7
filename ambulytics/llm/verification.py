"""Exact Jaccard verification of candidates on their word shingles, without materializing all pairs.

Candidates are grouped into clusters, in which each query node (``seeks``) is compared with every node. A
cluster too large for one task is split into tiles, each with a subset of its query and target nodes.

Tiles are processed in two passes. The first uses only set sizes and sketches, which give a lower bound on
the symmetric difference (the bitmap filter of Sandes, Teodoro and Melo). Only nodes that still have a
candidate are joined to their text for the second. Each pair belongs to one tile, so it is verified at
most once.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ambulytics.llm.arrays import binary_array, lengths_to_offsets
from ambulytics.llm.pigeonhole import JaccardThreshold
from ambulytics.llm.workers import in_small_batches, ship_library
from ambulytics.operators.skew import skew_join
from ambulytics.sources.scratch import materialize, materialized

_SKETCH_BITS_PER_TOKEN = 4
# Tiles with few query nodes hold fewer target bytes, by up to this factor, for more parallelism at no cost.
_MIN_SKETCH_WIDTH = 16
_MIN_ROW_BYTES = 512
_RESULTS_PER_BATCH = 10_000


class Member(NamedTuple):
    """A node assigned to a tile as a query (``in_row``), a target (``in_column``), or both.

    Comparisons can be skipped for nodes in the same ``component``, nodes already compared with it
    (``met``), and nodes that share an ``earlier`` cluster with it.
    """

    tile: int
    in_row: bool
    in_column: bool
    node: int
    seeks: bool
    component: int
    met: list[int]
    earlier: list[int]
    size: int
    sketch: bytes
    text: str | None

    def is_new_to(self, other: "Member") -> bool:
        """Return whether the pair has not been compared before and shares no earlier cluster."""
        already_compared = other.node in self.met or self.node in other.met
        return not already_compared and set(self.earlier).isdisjoint(other.earlier)


def build_sketches(tokens: np.ndarray, size: np.ndarray) -> pa.BinaryArray:
    """Build an XOR bitmap per set from the concatenated token hashes. Each token flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the sets' symmetric difference. Lengths
    are powers of two, so a longer bitmap can be XOR-folded to the length of a shorter one.
    """
    n_bits = np.maximum(
        64, 2 ** np.frexp(_SKETCH_BITS_PER_TOKEN * size)[1].astype(np.int64)
    )
    offsets = lengths_to_offsets(n_bits)
    bits = np.zeros(offsets[-1], np.uint8)
    bit_indices = np.repeat(offsets[:-1], size) + tokens.view(np.int64) % np.repeat(
        n_bits, size
    )
    np.add.at(bits, bit_indices, np.uint8(1))
    return binary_array(offsets // 8, np.packbits(bits & 1))


@in_small_batches
@materialized
def verified_links(
    clusters: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: JaccardThreshold,
    tile_bytes: int,
    spanning: bool,
) -> DataFrame:
    """Return the edges ``(a, b, jaccard)`` from ``compared_pairs`` that meet the threshold."""
    compared_df = compared_pairs(
        clusters, texts, width, threshold, tile_bytes, spanning
    )
    return compared_df.where("linked").drop("linked")


def compared_pairs(
    clusters: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: JaccardThreshold,
    tile_bytes: int,
    spanning: bool,
) -> DataFrame:
    """Return the pairs ``(a, b)`` that needed an exact comparison, with ``jaccard`` and a ``linked`` flag.

    ``clusters`` has one row per ``cluster`` and ``node``, with the query flag ``seeks``, the node's
    ``component``, the nodes already compared with it (``met``) and all its ``clusters``. With
    ``spanning``, each tile skips pairs that it has already connected.
    """
    nodes_df = clusters.join(texts.select("node", "n_bytes", "size", "sketch"), "node")
    tiles_df = _assign_tiles(materialize(nodes_df), tile_bytes).withColumn(
        "text", F.lit(None).cast("string")
    )
    schema = tiles_df.select(*Member._fields).schema
    candidates_df = materialize(
        _map_tiles(tiles_df, partial(_filter_candidates, threshold=threshold), schema)
    )
    return _map_tiles(
        skew_join(candidates_df.drop("text"), texts.select("node", "text"), ["node"]),
        partial(_verify_pairs, width=width, threshold=threshold, spanning=spanning),
        StructType.fromDDL("a long, b long, jaccard double, linked boolean"),
    )


def _assign_tiles(clusters: DataFrame, tile_bytes: int) -> DataFrame:
    """Split each cluster into a grid, replicating query nodes across a row and all nodes down a column."""
    n_bytes = F.greatest("n_bytes", F.lit(_MIN_ROW_BYTES))
    query_bytes = F.sum(F.when(F.col("seeks"), n_bytes))
    column_bytes = F.least(
        F.lit(tile_bytes),
        F.greatest(query_bytes, F.lit(tile_bytes / _MIN_SKETCH_WIDTH)),
    )
    grids_df = clusters.groupBy("cluster").agg(
        F.least(F.ceil(query_bytes / tile_bytes), F.count_if("seeks")).alias("rows"),
        F.least(F.ceil(F.sum(n_bytes) / column_bytes), F.count("*")).alias("columns"),
    )

    def tile_id(row: Column, column: Column) -> Column:
        return F.xxhash64("cluster", row, column)

    def index_range(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    row = F.pmod(F.xxhash64("node"), "rows")
    column = F.pmod(F.xxhash64("node"), "columns")
    row_tiles = F.when(
        F.col("seeks"), F.transform(index_range("columns"), lambda j: tile_id(row, j))
    )
    column_tiles = F.transform(index_range("rows"), lambda i: tile_id(i, column))
    tiles = F.posexplode(F.array_union(row_tiles.otherwise(F.array()), column_tiles))
    in_row = F.col("seeks") & (F.col("place") < F.col("columns"))
    return (
        skew_join(clusters, grids_df.where(F.col("rows") > 0), ["cluster"])
        .withColumn(
            "earlier",
            F.filter("clusters", lambda cluster_id: cluster_id < F.col("cluster")),
        )
        .select("*", tiles.alias("place", "tile"))
        .withColumns(
            {"in_row": in_row, "in_column": ~in_row | (F.col("place") == column)}
        )
    )


def _map_tiles(
    tiles_df: DataFrame,
    func: Callable[[list[Member]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    ship_library(tiles_df.sparkSession)
    row_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            Member(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        rows = (
            row
            for _, tile in groupby(members, attrgetter("tile"))
            for row in func(list(tile))
        )
        while results := list(islice(rows, _RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    sorted_df = (
        tiles_df.select(*Member._fields)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return sorted_df.mapInArrow(process_batches, schema)


def _iter_candidate_pairs(
    members: list[Member], threshold: JaccardThreshold, component: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs assigned to this tile that pass the size and bitmap filters.

    The caller may update ``component`` during iteration.
    """
    get_fields = attrgetter("in_row", "in_column", "node", "seeks", "size")
    in_row, in_column, node, is_query, size = map(
        np.array, zip(*map(get_fields, members))
    )
    sketches = _fold_bitmaps([member.sketch for member in members])
    for i in np.flatnonzero(in_row).tolist():
        targets = np.flatnonzero(
            in_column & (component != component[i]) & (~is_query | (node > node[i]))
        )
        hamming_distance = np.bitwise_count(sketches[targets] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        min_difference = np.maximum(hamming_distance, abs(size[targets] - size[i]))
        for j in targets[
            min_difference <= threshold.max_difference(size[targets] + size[i])
        ].tolist():
            if members[i].is_new_to(members[j]):
                yield i, j


def _fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    n_words = min(map(len, bitmaps)) // 8
    blocks = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, n_words)
    return np.bitwise_xor.reduceat(
        blocks, lengths_to_offsets(list(map(len, bitmaps)))[:-1] // (8 * n_words)
    )


def _filter_candidates(
    members: list[Member], threshold: JaccardThreshold
) -> list[Member]:
    pairs = _iter_candidate_pairs(
        members, threshold, np.array([member.component for member in members])
    )
    return [members[index] for index in {index for pair in pairs for index in pair}]


def _verify_pairs(
    members: list[Member], width: int, threshold: JaccardThreshold, spanning: bool
) -> Iterator[tuple]:
    @cache
    def get_shingles(index: int) -> set[bytes]:
        words = members[index].text.encode().lower().split()
        return {
            b" ".join(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }

    component = np.array([member.component for member in members])
    for i, j in _iter_candidate_pairs(members, threshold, component):
        if component[i] != component[j]:
            overlap = len(get_shingles(i) & get_shingles(j))
            size_sum = len(get_shingles(i)) + len(get_shingles(j))
            is_linked = threshold.is_met(overlap, size_sum)
            if is_linked and spanning:
                component[component == component[j]] = component[i]
            yield members[i].node, members[j].node, overlap / (
                size_sum - overlap
            ), is_linked
