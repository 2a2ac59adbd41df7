"""Corpus fixtures shared by the text operator tests."""

from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ambulytics.llm.documents import read_documents
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    Doc,
    make_arrow_table,
    make_edge_case_docs,
)

_LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


class Corpus(NamedTuple):
    folder: str
    docs: list[Doc]


def write_corpus(folder: Path, docs: list[Doc]) -> Corpus:
    """Write the documents as three Parquet files, with extra columns to test for name collisions.

    Every third document is labelled high quality, and every ninth text is also a benchmark item.
    """
    (folder / "documents.parquet").mkdir()
    for file_index in range(3):
        table = make_arrow_table(docs[file_index::3], CONFLICTING_COLUMNS)
        pq.write_table(table, folder / "documents.parquet" / f"{file_index}.parquet")
    labels = [{"doc_id": doc.doc_id, "quality": 1, "toxic": 0} for doc in docs[::3]]
    pq.write_table(
        pa.Table.from_pylist(labels, _LABELS_SCHEMA), folder / "labels.parquet"
    )
    benchmark_items = (
        make_arrow_table(docs[::9])
        .select(["doc_id", "text"])
        .rename_columns(["item_id", "text"])
    )
    pq.write_table(benchmark_items, folder / "benchmark.parquet")
    return Corpus(str(folder), docs)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> Corpus:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), make_edge_case_docs())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> Corpus:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(scope="session")
def sample_corpus(sample_warehouse: str) -> Corpus:
    table = pq.read_table(
        f"{sample_warehouse}/documents.parquet", columns=list(Doc._fields)
    )
    return Corpus(sample_warehouse, [Doc(**row) for row in table.to_pylist()])


@pytest.fixture(params=["odd_corpus", "empty_corpus", "sample_corpus"])
def corpus(request: pytest.FixtureRequest) -> Corpus:
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_docs(spark: SparkSession, odd_corpus: Corpus) -> DataFrame:
    return read_documents(spark, odd_corpus.folder)
