"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

1. Each vector gets a key on each of several Hilbert curves. Spark range-partitions the keys to compute
   the vector's exact position on each curve.
2. A query's candidates are the rows within a window radius (``reach``) of its positions. The radius is
   calibrated as the smallest one at which a sample of queries achieves the target recall.
3. Each curve is split into blocks of rows, and each block is scored against the queries whose windows
   overlap it. The top candidates from all windows are merged and ranked by exact inner product. Once a
   query has k results, its k-th score is used as a threshold to prune candidates on later curves.

Windows are measured in rows rather than keys, so duplicate vectors do not cause task skew. For clustered
embeddings the radius is roughly the cluster size. For unstructured vectors no ordering helps, and the
radius grows to a fixed fraction of all rows; use ``CurveIndex.reach_for`` to check before searching.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambulytics.llm.arrays import list_array, ragged_indices
from ambulytics.llm.curves import Curves, to_padded_matrix
from ambulytics.llm.ordering import with_offsets
from ambulytics.llm.workers import (
    in_small_batches,
    map_groups,
    map_chunks,
    apply_chunked_udf,
)
from ambulytics.operators.ranking import top_per_key
from ambulytics.sources.scratch import materialized

_PAIR_SCHEMA = "query_id long, vec_id long, score double"

# A tile pairs one block of candidates with the queries from one range of _STRETCH_ROWS rows.
_MAX_BLOCK_ROWS = 4_096
_STRETCH_ROWS = 65_536
_SCORES_PER_BATCH = 2**20
# Each curve shuffles the vectors once, so this limits shuffle disk usage.
_CURVES_PER_PASS = 2


@dataclass(frozen=True)
class CurveIndex:
    """An index of ``vec_id``, ``vector`` and curve positions (``places``); see ``index_vectors``.

    Queries are the indexed rows that match a predicate on ``vec_id``. All rows with a different id are
    candidates. Ties in score are broken by the smaller id.
    """

    rows: DataFrame
    width: int
    n_curves: int

    def search(self, is_query: Column, count: int, reach: int) -> DataFrame:
        """Return the top ``count`` in each query's windows: ``query_id``, ``rank``, ``vec_id``, ``score``."""
        top_k = self.rows.sparkSession.range(0).selectExpr(
            "id AS query_id", "id AS vec_id", "0D AS score"
        )
        search_tile = partial(_top_k_in_tile, width=self.width, count=count)
        thresholds = None
        for start in range(0, self.n_curves, _CURVES_PER_PASS):
            tiles = self.tiles(
                is_query,
                reach,
                range(self.n_curves)[start : start + _CURVES_PER_PASS],
                thresholds,
            )
            top_k = _merge_top_k(
                top_k, map_groups(tiles, "tile", search_tile, _PAIR_SCHEMA), count
            )
            thresholds = top_k.filter(F.col("rank") == count).selectExpr(
                "query_id AS vec_id", "score AS bar"
            )
        return top_k

    def tiles(
        self,
        is_query: Column,
        reach: int,
        curves: range,
        thresholds: DataFrame | None = None,
    ) -> DataFrame:
        """Assign rows to each ``tile`` of the given curves as queries (``asks`` is true) or candidates.

        ``thresholds`` optionally maps a query's ``vec_id`` to the minimum candidate score (``bar``).
        """
        block_rows = min(_MAX_BLOCK_ROWS, 1 + reach // 2)
        position = F.col("place")
        block = F.floor(position / block_rows)
        query_range = F.floor(position / _STRETCH_ROWS)

        def buckets_in_window(first: Column, last: Column, bucket_size: int) -> Column:
            lower_bound = F.greatest(first - reach, F.lit(0))
            upper_bound = last + reach
            return F.sequence(
                F.floor(lower_bound / bucket_size), F.floor(upper_bound / bucket_size)
            )

        def assign_tile(query_range: Column, block: Column, as_query: bool) -> Column:
            return F.struct(
                F.xxhash64("curve", query_range, block).alias("tile"),
                F.lit(as_query).alias("asks"),
            )

        query_ranges = buckets_in_window(
            block * block_rows, (block + 1) * block_rows - 1, _STRETCH_ROWS
        )
        candidate_tiles = F.transform(
            query_ranges, lambda x: assign_tile(x, block, False)
        )
        query_tiles = F.transform(
            buckets_in_window(position, position, block_rows),
            lambda x: assign_tile(query_range, x, True),
        )
        positions = F.posexplode(
            F.slice("places", curves.start + 1, len(curves))
        ).alias("curve", "place")

        def explode_tiles(df: DataFrame, assignments: Column) -> DataFrame:
            passthrough_cols = ["vec_id", "vector", "bar"]
            return df.select(*passthrough_cols, positions).select(
                *passthrough_cols, F.inline(assignments)
            )

        candidates = self.rows.withColumn("bar", F.lit(None).cast("double"))
        queries = (
            candidates
            if thresholds is None
            else self.rows.join(thresholds, "vec_id", "left")
        )
        return explode_tiles(candidates, candidate_tiles).union(
            explode_tiles(queries.filter(is_query), query_tiles)
        )

    def reach_for(
        self, is_query: Column, count: int, recall: float, sample_queries: int = 512
    ) -> int:
        """Return the smallest window radius at which a sample of the queries achieves ``recall``.

        Ground truth comes from a brute-force comparison of the sample with all rows. The radius is at
        least ``count``, so a query at the end of a curve still has enough candidates.
        """
        sample = _sample_vectors(self.rows.filter(is_query), sample_queries)
        if not sample.num_rows:
            return count
        broadcast_sample = self.rows.sparkSession.sparkContext.broadcast(sample)
        width, n_curves = self.width, self.n_curves

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            (queries,) = broadcast_sample.value.to_batches()
            no_thresholds = np.full(len(queries), -np.inf)
            query_idx, candidate_idx, pairs = _top_k_pairs(
                queries, no_thresholds, batch, width, count
            )
            query_positions, candidate_positions = (
                to_padded_matrix(side["places"], n_curves) for side in (queries, batch)
            )
            return pairs.append_column(
                "gap",
                np.abs(
                    query_positions[query_idx] - candidate_positions[candidate_idx]
                ).min(axis=1),
            )

        pairs = map_chunks(
            self.rows.select("vector", "vec_id", "places"),
            score_batch,
            f"{_PAIR_SCHEMA}, gap double",
        )
        gaps = _rank_top_k(pairs, count).select("gap").toArrow()["gap"].to_numpy()
        return max(
            count,
            int(np.quantile(gaps, recall, method="inverted_cdf")) if len(gaps) else 0,
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    count: int = 20,
    recall: float = 0.93,
    n_curves: int = 16,
) -> DataFrame:
    """Index and search the embeddings, using a window radius calibrated to the target ``recall``.

    A query with fewer than ``count`` candidates returns all of them. The result is empty if there are no
    queries or no candidates, as with empty input. See ``index_vectors`` for which rows are included.
    """
    if count < 1 or not 0 < recall <= 1:
        raise ValueError(
            "a search needs a count of at least 1, and a recall above 0 and up to 1"
        )

    @materialized
    def search(embeddings: DataFrame) -> DataFrame:
        index = index_vectors(embeddings, n_curves)
        return index.search(is_query, count, index.reach_for(is_query, count, recall))

    return search(embeddings)


@in_small_batches
def index_vectors(
    embeddings: DataFrame, n_curves: int = 16, sample_rows: int = 4_096, seed: int = 0
) -> CurveIndex:
    """Index each ``vec_id`` and ``embedding`` on curves fitted to a sample of ``sample_rows`` rows.

    A row is dropped if its id is null, or if its vector is null, empty, zero or has a null or non-finite
    component. Short vectors are zero-padded and rows are deduplicated. Different vectors with the same
    id are separate candidates, but share one result set as queries. Other columns are ignored. Curve
    positions depend only on a vector's direction, while scores also depend on its magnitude.
    """
    if n_curves < 1:
        raise ValueError("an index needs at least one curve")
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors = embeddings.filter(
        F.isnotnull("vec_id") & (F.ln(squared_norm) < float("inf"))
    ).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = to_padded_matrix(
        _sample_vectors(vectors, sample_rows)["vector"].combine_chunks(), width
    )
    curves = Curves.fit(sample if len(sample) else np.ones((1, width)), n_curves, seed)
    return CurveIndex(_add_curve_positions(vectors, curves), width, n_curves)


def _sample_vectors(df: DataFrame, sample_size: int) -> pa.Table:
    return (
        df.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(sample_size)
        .toArrow()
        .combine_chunks()
    )


@materialized
def _add_curve_positions(vectors: DataFrame, curves: Curves) -> DataFrame:
    """Add each vector's curve positions. Only ids and keys are sorted; vectors shuffle once, for the join."""

    def compute_curve_keys(batch: pa.RecordBatch) -> pa.ListArray:
        keys = curves.keys(to_padded_matrix(batch["vector"], curves.width))
        return list_array(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())

    id_cols = ["vec_id", "version"]
    versioned = vectors.withColumn("version", F.xxhash64("vector"))
    keys = apply_chunked_udf(
        vectors.sparkSession, compute_curve_keys, "array<long>", vector=F.col("vector")
    )
    entries = (
        versioned.select(*id_cols, keys.alias("keys"))
        .dropDuplicates(id_cols)
        .select(
            *id_cols, F.posexplode("keys").alias("curve", "key"), F.lit(1).alias("one")
        )
    )
    positions = (
        with_offsets(entries, ["curve"], ["key", *id_cols], "one")
        .groupBy(*id_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("curve", "offset")))["offset"].alias(
                "places"
            )
        )
    )
    return versioned.dropDuplicates(id_cols).join(positions, id_cols).drop("version")


@materialized
def _merge_top_k(found: DataFrame, more: DataFrame, count: int) -> DataFrame:
    pairs = found.select(more.columns).union(more).distinct()
    return _rank_top_k(pairs, count).select("query_id", "rank", "vec_id", "score")


def _rank_top_k(pairs: DataFrame, count: int) -> DataFrame:
    return top_per_key(pairs, ["query_id"], [F.desc("score"), "vec_id"], count, "rank")


def _top_k_in_tile(tile: pa.Table, width: int, count: int) -> pa.Table:
    (batch,) = tile.combine_chunks().to_batches()
    is_query = batch["asks"].to_numpy(zero_copy_only=False)
    thresholds = batch["bar"].fill_null(-np.inf).to_numpy()[is_query]
    return pa.table(
        _top_k_pairs(
            batch.filter(is_query), thresholds, batch.filter(~is_query), width, count
        )[2]
    )


def _top_k_pairs(
    queries: pa.RecordBatch,
    thresholds: np.ndarray,
    candidates: pa.RecordBatch,
    width: int,
    count: int,
) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Return each query's top candidates as query row indices, candidate row indices and scored id pairs."""
    query_matrix = to_padded_matrix(queries["vector"], width)
    candidate_matrix = to_padded_matrix(candidates["vector"], width)
    query_id = queries["vec_id"].to_numpy()
    vec_id = candidates["vec_id"].to_numpy()
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    batch_size = 1 + _SCORES_PER_BATCH // (1 + len(candidate_matrix))
    for start in range(
        0, len(query_matrix) if len(candidate_matrix) else 0, batch_size
    ):
        batch = slice(start, start + batch_size)
        query_idx, candidate_idx = _prune_candidates(
            query_matrix[batch],
            thresholds[batch],
            candidate_matrix,
            query_id[batch, None] != vec_id,
            count,
        )
        # Sum in a fixed order so that a pair gets a bit-identical score in every tile.
        score = sum(
            q[query_idx] * c[candidate_idx]
            for q, c in zip(query_matrix[batch].T, candidate_matrix.T)
        )
        top_k = np.lexsort((vec_id[candidate_idx], -score, query_idx))[
            ragged_indices(np.bincount(query_idx))[1] < count
        ]
        results.append((start + query_idx[top_k], candidate_idx[top_k], score[top_k]))
    query_idx, candidate_idx, score = map(np.concatenate, zip(*results))
    pairs = {
        "query_id": query_id[query_idx],
        "vec_id": vec_id[candidate_idx],
        "score": score,
    }
    return query_idx, candidate_idx, pa.record_batch(pairs)


def _prune_candidates(
    query_matrix: np.ndarray,
    thresholds: np.ndarray,
    candidate_matrix: np.ndarray,
    allowed: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed pairs that could be in the top k, given the matrix product's rounding error.

    Top-k selection is only needed for queries with more than ``count`` candidates above their threshold.
    """
    scores = query_matrix @ candidate_matrix.T
    score_bound = np.abs(query_matrix).sum(axis=1) * np.abs(candidate_matrix).max()
    tolerance = 4 * query_matrix.shape[1] * np.finfo(float).eps * score_bound
    keep_mask = allowed & (scores >= (thresholds - tolerance)[:, None])
    if len(over_limit := np.flatnonzero(np.count_nonzero(keep_mask, axis=1) > count)):
        masked_scores = np.where(keep_mask[over_limit], scores[over_limit], -np.inf)
        keep_mask[over_limit] = (
            masked_scores
            >= (np.partition(masked_scores, -count)[:, -count] - tolerance[over_limit])[
                :, None
            ]
        )
    return np.nonzero(keep_mask)
