"""Test repeated-passage removal against reference SQL and a brute-force n-gram lookup."""

import random

import pyarrow as pa
import pytest

from ambulytics import plain_sql
from ambulytics.llm.queries import repeated_passage_report
from ambulytics.llm.substrings import find_repeats, remove_repeats
from ambulytics.llm.suffix_trees import SuffixTree, branches_in_share, repeats_in_share
from ambulytics.operators.skew import HOT_ROWS_SETTING
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.made_up import (
    Doc,
    make_df,
    make_docs,
    make_edge_case_docs,
    generate_text,
    words,
)
from tests.work import measured_work


def find_covered_words(docs: list[Doc], window: int) -> set[tuple[int, int]]:
    first_doc_ids, covered = {}, set()
    for doc in sorted(
        (doc for doc in docs if doc.doc_id is not None), key=lambda doc: doc.doc_id
    ):
        doc_words = words(doc.text)
        for start in range(len(doc_words) - window + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(doc_words[start : start + window]), doc.doc_id
                )
                < doc.doc_id
            ):
                covered.update((doc.doc_id, start + offset) for offset in range(window))
    return covered


def test_report_matches_reference_sql(spark, corpus):
    report_df = repeated_passage_report(spark, corpus.folder)
    assert_matches_sql(
        report_df, corpus.folder, plain_sql.load_statement("repeated_passage_report")
    )


@pytest.mark.parametrize(
    ("window", "bounds"),
    [
        (13, {}),
        (13, {"max_suffixes": 25}),
        (13, {"max_suffixes": 25, "max_broadcast": 0}),
        (3, {"max_suffixes": 400}),
    ],
)
def test_repeats_are_independent_of_prefix_partitioning(
    spark, configure, window, bounds
):
    configure(HOT_ROWS_SETTING, 25)
    rng = random.Random(window)
    repetitive_texts = [
        " ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(120)
    ]
    docs = [
        *make_edge_case_docs(),
        *[Doc(5_000 + n, text) for n, text in enumerate(repetitive_texts)],
    ]
    repeats = find_repeats(make_df(spark, docs), window, **bounds).collect()
    covered = {
        (row.doc_id, position)
        for row in repeats
        for position in range(row.start, row.end)
    }
    assert covered == find_covered_words(docs, window)
    assert all(row.first_doc_id < row.doc_id for row in repeats)
    assert not any((row.doc_id, row.end) in covered for row in repeats)


@pytest.mark.usefixtures("many_tasks")
def test_passage_in_every_document_does_not_skew_shuffle(spark):
    passage = generate_text("boilerplate", 13)
    docs_df = make_df(
        spark, make_docs(f"w{n % 7} {passage} w{n % 5}" for n in range(10_000))
    )
    with measured_work(spark) as metrics:
        repeats_df = find_repeats(docs_df)
    assert_rows_equal(repeats_df.groupBy("first_doc_id").count(), [(0, 9_999)])
    assert metrics.most_shuffled_to_one_task < 3_500


@pytest.mark.parametrize("n_copies", [1, 5])
def test_partition_yields_one_row_per_duplicated_passage(n_copies):
    suffixes = [
        {
            "after": f"w{pos} w{pos + 1} w{pos + 2}",
            "doc_id": n,
            "version": 0,
            "position": pos,
            "serial": 0,
        }
        for n in range(n_copies)
        for pos in [*range(40), 42, 46]
    ]
    string_fields = dict.fromkeys(["after", "before"], "string")
    long_fields = dict.fromkeys(["doc_id", "serial"], "int64")
    schema = pa.schema(
        {**string_fields, **long_fields, "version": "int32", "position": "int32"}
    )
    branches = branches_in_share(
        pa.RecordBatch.from_pylist(suffixes, schema), window=3, reach=0
    )
    resolved_branches = pa.table(
        {"leaves": branches["leaves"], "first_doc_id": branches["doc_id"]}
    )
    repeats = [
        tuple(row.values())
        for row in repeats_in_share(resolved_branches, window=3).to_pylist()
    ]
    assert repeats == [
        (n, 0, *span, 0) for n in range(1, n_copies) for span in [(0, 45), (46, 49)]
    ]


def test_nodes_group_phrases_by_common_prefix():
    tree = SuffixTree(
        pa.array(["a b c", "b", "a b d", "a b c", "a", "b", None]), depth=3
    )

    def get_groups(depth: int) -> list[list[int]]:
        nodes = tree.nodes(depth).tolist()
        return sorted(
            [i for i, phrase_node in enumerate(nodes) if phrase_node == node]
            for node in set(nodes)
        )

    assert get_groups(0) == [[0, 1, 2, 3, 4, 5, 6]]
    assert get_groups(1) == [[0, 2, 3, 4], [1, 5], [6]]
    assert get_groups(2) == [[0, 2, 3], [1], [4], [5], [6]]
    assert get_groups(3) == [[0, 3], [1], [2], [4], [5], [6]]


def test_removal_preserves_whitespace_in_remaining_text(spark):
    texts = ["é b c d", "x\n\né  b\nc y\tz b c d", "é b c d", None, "q r s q r s"]
    cleaned_df = remove_repeats(make_df(spark, make_docs(texts)), window=3)
    expected = [
        ("é b c d", 7),
        ("x\n\ny\tz ", 7),
        ("", 0),
        (None, None),
        ("q r s q r s", 11),
    ]
    assert_rows_equal(cleaned_df.select("text", "n_chars"), expected)
