"""Test suffix arrays and periodic runs against a brute-force search of all periods and positions."""

from collections.abc import Sequence
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ambulytics.llm.documents import read_documents
from ambulytics.llm.periodic_runs import collapse_runs, find_runs, summarize_runs
from ambulytics.llm.suffix_arrays import (
    SuffixArray,
    find_branching_squares,
    find_maximal_runs,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.made_up import digest, make_df, make_docs, generate_text, words

sequences = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 6)),
    max_size=6,
).map(lambda parts: [symbol for unit, repeats in parts for symbol in unit * repeats])


def reference_runs(
    items: Sequence, min_length: int = 6, min_periods: int = 4
) -> list[tuple[int, int, int]]:
    symbols = np.unique(np.array(items, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(items) // min_periods + 1):
        matches = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        starts, ends = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        is_long_enough = ends + period - starts >= max(min_length, min_periods * period)
        for start, end in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
        ):
            period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_summary(doc_id: int | None, tokens: list[str]) -> tuple:
    runs = reference_runs(tokens)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = max(runs, key=lambda run: run[1], default=None)
    return (
        doc_id,
        len(runs),
        *([*longest, 1000 * longest[1] // longest[2]] if longest else [None] * 4),
        digest(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        digest(
            " ".join(
                word for pos, word in enumerate(tokens) if pos not in dropped_positions
            )
        ),
    )


def compute_maximal_runs(symbols: Sequence[int]) -> list[tuple]:
    return list(
        zip(
            *[column.tolist() for column in find_maximal_runs(np.array([*symbols, -1]))]
        )
    )


@settings(deadline=None, database=None, derandomize=True)
@given(sequences)
def test_suffix_array_and_lcp_match_naive_sort(symbols):
    symbols = [*symbols, -1]
    index = SuffixArray(np.array(symbols))
    suffixes = sorted(symbols[pos:] for pos in range(len(symbols)))
    assert [symbols[pos:] for pos in index.suffixes] == suffixes
    assert index.rank[index.suffixes].tolist() == list(range(len(symbols)))
    assert index.lcp.tolist() == [
        0,
        *[len(commonprefix(pair)) for pair in pairwise(suffixes)],
        0,
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(sequences)
def test_finds_each_branching_square_and_run_exactly_once(symbols):
    terminated = [*symbols, -1]
    squares = np.hstack(
        list(find_branching_squares(SuffixArray(np.array(terminated))))
    ).T.tolist()
    assert sorted(squares) == [
        [pos, period]
        for pos in range(len(symbols))
        for period in range(1, (len(symbols) - pos) // 2 + 1)
        if len(commonprefix([terminated[pos:], terminated[pos + period :]])) == period
    ]
    assert compute_maximal_runs(symbols) == reference_runs(symbols, 0, 2)


def test_batched_search_matches_reference_on_fibonacci_word(monkeypatch):
    monkeypatch.setattr("ambulytics.llm.suffix_arrays._TESTS_AT_ONCE", 500)
    previous, word = [0], [0, 1]
    while len(word) < 2_000:
        previous, word = word, word + previous
    assert compute_maximal_runs(word) == reference_runs(word, 0, 2)


def test_summaries_match_python_reference(spark, corpus):
    summaries = summarize_runs(find_runs(read_documents(spark, corpus.folder)))
    plan = get_physical_plan(summaries, "simple")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert_rows_equal(
        summaries,
        [reference_summary(doc.doc_id, words(doc.text)) for doc in corpus.docs],
    )


def test_handles_nested_overlapping_and_tied_runs_within_document_boundaries(spark):
    texts = [
        "a a a a a a b " * 4,
        "a a a a a a b a b a b a b",
        "a a a a a a x b b b b b b",
        *["a a a a a", "a", "A a a a a a", "a b a b a b a", "a b c " * 4],
    ]
    summaries = summarize_runs(find_runs(make_df(spark, make_docs(texts))))
    assert_rows_equal(
        summaries,
        [reference_summary(doc_id, words(text)) for doc_id, text in enumerate(texts)],
    )
    assert_rows_equal(
        summaries.filter("n_runs > 1").select("n_runs", "start"),
        [(5, 0), (2, 5), (2, 0)],
    )


def test_long_runs_are_not_split(spark):
    unit = words(generate_text("unit", 30_000))
    texts = [
        "la " * 300_000,
        " ".join(["first", *[word for word, _ in groupby(unit)] * 5]),
    ]
    period = (len(texts[1].split()) - 1) // 5
    runs = find_runs(make_df(spark, make_docs(texts))).selectExpr("inline(runs)")
    assert_rows_equal(runs, [(0, 300_000, 1), (1, 5 * period, period)])


def test_collapse_runs_preserves_whitespace_and_other_columns(spark, odd_docs):
    expected_by_text = {
        " so\tgo on go on go on\ngo on  end\n": " so\tgo on end\n",
        "é é é é é é": "é ",
    }
    expected_by_text |= {"": "", None: None}
    collapsed_df = collapse_runs(make_df(spark, make_docs(expected_by_text)))
    assert_rows_equal(
        collapsed_df.select("doc_id", "text"), enumerate(expected_by_text.values())
    )
    assert_rows_equal(
        collapse_runs(odd_docs).drop("text", "n_chars"),
        odd_docs.drop("text", "n_chars").collect(),
    )


def test_rejects_min_periods_below_two(odd_docs):
    with pytest.raises(ValueError, match="two periods"):
        find_runs(odd_docs, min_periods=1)
