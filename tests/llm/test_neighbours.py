"""Test space-filling-curve nearest neighbour search against a brute-force reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ambulytics.llm.neighbours import CurveIndex, index_vectors, find_nearest_neighbours
from ambulytics.llm.queries import neighbour_report
from tests.compare import assert_rows_equal
from tests.work import measured_work

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def make_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(EMBEDDING_SCHEMA.names, r)) for r in rows], EMBEDDING_SCHEMA
        )
    )


def every_twentieth_filter():
    return F.col("vec_id") % 20 == 0


def brute_force_neighbours(
    vectors: np.ndarray, query_id: int, candidate_ids: np.ndarray, count: int = 20
) -> list[int]:
    other_ids = candidate_ids[candidate_ids != query_id]
    scores = (vectors[other_ids].astype(float) * vectors[query_id]).sum(axis=1)
    return other_ids[np.argsort(-scores, kind="stable")[:count]].tolist()


def compute_recall(result_df, vectors: np.ndarray) -> float:
    """Validate the ranks and scores, and return the recall against the exact nearest neighbours."""
    rows = sorted(result_df.collect())
    query_ids = range(0, len(vectors), 20)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    scores = [vectors[row.query_id].astype(float) @ vectors[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(scores, rel=1e-12)
    true_pairs = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in brute_force_neighbours(vectors, query_id, np.arange(len(vectors)))
    }
    return len(true_pairs & {(row.query_id, row.vec_id) for row in rows}) / len(
        true_pairs
    )


def make_clustered_vectors(n_rows: int, n_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(n_clusters, 48))[rng.integers(n_clusters, size=n_rows)]
    vectors += 0.2 * rng.normal(size=vectors.shape)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def test_report_recall_is_at_least_90_percent(spark, large_warehouse):
    table = pq.read_table(f"{large_warehouse}/embeddings.parquet").sort_by("vec_id")
    report = neighbour_report(spark, large_warehouse)
    assert dict(report.dtypes) == {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert compute_recall(report, np.stack(table["embedding"].to_numpy())) >= 0.9


def test_clustered_vectors_need_few_comparisons(spark):
    vectors = make_clustered_vectors(12_000, 300)
    index = index_vectors(make_df(spark, enumerate(vectors)), n_curves=6)
    radius = index.reach_for(every_twentieth_filter(), 20, 0.93, sample_queries=100)
    tiles = index.tiles(every_twentieth_filter(), radius, range(6)).groupBy("tile")
    comparisons_df = tiles.agg(
        F.expr("count_if(asks) * count_if(NOT asks) AS pairs")
    ).agg(F.sum("pairs"))
    assert comparisons_df.first()[0] < 0.2 * len(vectors) ** 2 / 20
    assert (
        compute_recall(index.search(every_twentieth_filter(), 20, radius), vectors)
        >= 0.9
    )


def test_search_returns_exact_top_k_within_windows(spark, monkeypatch):
    monkeypatch.setattr("ambulytics.llm.neighbours._STRETCH_ROWS", 50)
    vectors = make_clustered_vectors(900, 900)
    radius = 30
    block_rows = 16
    index = index_vectors(make_df(spark, enumerate(vectors)), n_curves=3)
    positions = np.array([row.places for row in sorted(index.rows.collect())])
    assert (np.sort(positions, axis=0) == np.arange(900)[:, None]).all()

    def get_window_candidates(query_id: int) -> np.ndarray:
        first_block, last_block = (
            (positions[query_id] + offset) // block_rows for offset in (-radius, radius)
        )
        return np.flatnonzero(
            (
                (first_block <= positions // block_rows)
                & (positions // block_rows <= last_block)
            ).any(axis=1)
        )

    expected = {
        query_id: brute_force_neighbours(
            vectors, query_id, get_window_candidates(query_id)
        )
        for query_id in range(0, 900, 20)
    }
    assert_rows_equal(
        index.search(every_twentieth_filter(), 20, radius).drop("score"),
        [
            (query_id, rank, vec_id)
            for query_id, neighbour_ids in expected.items()
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ],
    )


def test_score_threshold_pruning_reduces_shuffle_without_changing_results(
    spark, monkeypatch
):
    index = index_vectors(
        make_df(spark, enumerate(make_clustered_vectors(2_000, 2_000))), 4
    )
    original_tiles = CurveIndex.tiles

    def run_search() -> tuple[list, int]:
        with measured_work(spark) as metrics:
            rows = sorted(index.search(every_twentieth_filter(), 20, 200).collect())
        return rows, metrics.rows_shuffled

    rows, n_shuffled = run_search()
    monkeypatch.setattr(CurveIndex, "tiles", lambda *args: original_tiles(*args[:-1]))
    rows_without_pruning, n_shuffled_without_pruning = run_search()
    assert (
        rows == rows_without_pruning and n_shuffled < 0.8 * n_shuffled_without_pruning
    )


def test_duplicates_among_unnormalized_vectors_do_not_skew_tiles(spark):
    vectors = make_clustered_vectors(3_000, 60) * np.random.default_rng(6).uniform(
        0.5, 2, (3_000, 1)
    ).astype(np.float32)
    vectors[::3] = 3 * vectors[0]
    index = index_vectors(make_df(spark, enumerate(vectors)), n_curves=4)
    tile_sizes = Counter(
        tile
        for (tile,) in index.tiles(every_twentieth_filter(), 40, range(4))
        .select("tile")
        .collect()
    )
    assert max(tile_sizes.values()) < 50
    radius = index.reach_for(every_twentieth_filter(), 20, 0.93)
    assert (
        compute_recall(index.search(every_twentieth_filter(), 20, radius), vectors)
        >= 0.93
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (-20, [0, -1]),
        (5, [3]),
        (4, [1, 1]),
        (4, [1, 1]),
        (4, [2**-100, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, float("-inf")],
    ]
    rows = [
        *valid_rows,
        (None, [9, 9]),
        *[(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)],
    ]
    conflicting_columns = {
        name: F.lit("extra") for name in ("vector", "places", "score", "rank", "a.b")
    }
    assert_rows_equal(
        find_nearest_neighbours(
            make_df(spark, rows).withColumns(conflicting_columns),
            every_twentieth_filter(),
            n_curves=2,
        ),
        [
            *[(0, 1, 4, 3.0), (0, 2, 5, 3.0), (0, 3, 4, 2.0**-100), (0, 4, -20, -2.0)],
            *[(-20, 1, 4, 0.0), (-20, 2, 5, 0.0), (-20, 3, 4, -1.0), (-20, 4, 0, -2.0)],
        ],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    result = find_nearest_neighbours(
        make_df(spark, rows), every_twentieth_filter(), n_curves=1
    )
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"] and result.isEmpty()
    )
