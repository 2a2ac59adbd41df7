"""Test Hilbert sharding: curve properties, shard balancing and data skipping."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ambulytics.llm.ordering import with_offsets
from ambulytics.llm.queries import shard_report
from ambulytics.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from tests.compare import assert_rows_equal


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_contiguous_and_balanced_by_row_count(spark, corpus):
    report = shard_report(spark, corpus.folder)
    encoded_docs = [(doc.doc_id, (doc.text or "").encode()) for doc in corpus.docs]
    assert_rows_equal(
        report.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        [
            (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
            for doc_id, data in encoded_docs
        ],
    )
    assignments = sorted(report.select("shard", "slot", "curve_index").collect())
    counts = [sum(row.shard == shard for row in assignments) for shard in range(24)]
    assert max(counts) - min(counts) <= 1
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(24) for slot in range(counts[shard])
    ]
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)


def reference_cell_assignments(values: list, n_cells: int = 256) -> list[int]:
    """Map each value to the cell at the midpoint rank of the smallest value >= it that reaches a cell boundary."""
    counts = Counter(value for value in values if value is not None)
    cell_by_value = {None: 0}
    end = counts.total()
    total = counts.total()
    for value in sorted(counts, reverse=True):
        start = end - counts[value]
        if start * n_cells // total < end * n_cells // total:
            cell = (start + counts[value] // 2) * n_cells // total
        cell_by_value[value], end = cell, start
    return [cell_by_value[value] for value in values]


@pytest.mark.parametrize("name", ["odd_corpus", "sample_corpus"])
def test_shard_assignment_matches_in_memory_sort(spark, request, name):
    folder = request.getfixturevalue(name).folder
    table = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    cells = np.column_stack(
        [
            reference_cell_assignments(table[column])
            for column in ("lang", "source", "n_chars")
        ]
    )
    checksums = [zlib.crc32((text or "").encode()) for text in table["text"]]
    has_id = [doc_id is not None for doc_id in table["doc_id"]]
    rows = sorted(
        zip(hilbert_index(cells, 8).tolist(), checksums, has_id, table["doc_id"])
    )
    shard_counts, expected = Counter(), []
    for position, (index, *_, doc_id) in enumerate(rows):
        shard = (2 * position + 1) * 24 // (2 * len(rows))
        expected.append((doc_id, index, shard, shard_counts[shard]))
        shard_counts[shard] += 1
    assert_rows_equal(
        shard_report(spark, folder).select("doc_id", "curve_index", "shard", "slot"),
        expected,
    )


def test_filter_on_any_single_dimension_skips_most_shards(spark):
    rng = random.Random(1)
    rows = [
        (n, "", f"s{rng.randrange(100, 400)}", rng.paretovariate(1))
        for n in range(4_000)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, site string, score double"
    )
    dimensions = {"site": F.col("site"), "score": F.col("score")}
    bounds = compute_shard_bounds(assign_shards(docs_df, 64, dimensions)).collect()
    for column_index, name in enumerate(dimensions, start=2):
        is_scanned = [
            b[f"min_{name}"] <= row[column_index] <= b[f"max_{name}"]
            for row in rows[:99]
            for b in bounds
        ]
        assert sum(is_scanned) / len(is_scanned) < 0.22


def test_byte_balanced_shards_are_written_in_slot_order(odd_docs, tmp_path):
    docs_df = odd_docs.filter("NOT length(text) > 2000 OR text IS NULL")
    assigned_df = assign_shards(
        docs_df, 4, {"size": F.col("n_chars"), "key": F.col("lang")}, "bytes"
    )
    shard_sizes = Counter()
    ids_by_shard = defaultdict(list)
    for row in assigned_df.orderBy("slot").collect():
        shard_sizes[row.shard] += row.size
        ids_by_shard[row.shard].append(row.doc_id)
    assert all(
        abs(size - shard_sizes.total() / 4) <= 2008 for size in shard_sizes.values()
    )

    write_shards(docs_df, assigned_df, str(tmp_path / "shards"))
    for shard in range(4):
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert pq.ParquetFile(file).read()["doc_id"].to_pylist() == ids_by_shard[shard]


def test_running_totals_continue_across_range_partitions_and_ties(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        *[("hot", 1, 2)] * 300,
        *[(None, position, position) for position in range(50)],
        ("hot", 0, 5),
    ]
    df = spark.createDataFrame(rows, "name string, place int, weight int")
    expected = [
        *[("hot", 1, 2, 5 + 2 * i, 605) for i in range(300)],
        *[
            (None, position, position, sum(range(position)), 1225)
            for position in range(50)
        ],
        ("hot", 0, 5, 0, 605),
    ]
    assert_rows_equal(with_offsets(df, ["name"], ["place"], "weight"), expected)
