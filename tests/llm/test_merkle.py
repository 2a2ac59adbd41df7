"""Tests for Merkle fingerprints: equality, edit ranges and similarity."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ambulytics.llm.documents import read_documents
from ambulytics.llm.merkle import (
    SECTION,
    SENTENCE,
    build_tree,
    find_changed_paragraphs,
    compare_versions,
    diff_trees,
    fingerprint_documents,
)
from tests.compare import assert_rows_equal
from tests.llm.made_up import make_df, make_docs, generate_text


def test_root_hashes_match_iff_texts_are_equal(spark, corpus):
    rows = fingerprint_documents(read_documents(spark, corpus.folder)).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(rows) == len(corpus.docs)
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )
    assert all(row.branches[0].digest.hex() == row.fingerprint for row in rows)


@settings(database=None, derandomize=True)
@given(st.text("ab.! \n\r🙂", max_size=60))
def test_leaves_cover_text_without_gaps_or_overlaps(text):
    leaf_ranges = sorted(
        node[2:4] for node in build_tree(text).walk() if node.level == SENTENCE
    )
    assert "".join(text[start:end] for start, end in leaf_ranges) == text


def test_blank_line_ends_section():
    text = "".join(f"Line {number}.\n\n" for number in range(30))
    assert sum(node.level == SECTION for node in build_tree(text).walk()) == 30


def test_insertion_changes_only_ancestor_nodes():
    text = generate_text("long", 30_000)
    before, after = [
        {n.digest for n in build_tree(t).walk()} for t in (text, f"New line.\n{text}")
    ]
    assert len(before) > 4_000 and len(after - before) < 25


def test_compare_versions_returns_similarity_and_edit_ranges(spark):
    text = "Oné. Two.\nThree. Four.\n\nFive."
    cases = [
        (text, text, 1.0, [], []),
        (text, text.replace("Three", "3"), 2 * 22 / 54, [(10, 17)], [(10, 13)]),
        ("One. Two. End.", "Two. One. End.", 1.0, [(0, 5)], [(5, 10)]),
        (
            "Aa. Bb. Cc. End.",
            "Bb. Aa. Cc. Fin.",
            0.75,
            [(0, 4), (12, 16)],
            [(4, 8), (12, 16)],
        ),
        ("Aa. Aa. Cc. End.", "Aa. Cc. Fin.", 16 / 28, [(4, 8), (12, 16)], [(8, 12)]),
        (text, "Other.", 0.0, [(0, 29)], [(0, 6)]),
        ("x" * 500, "x" * 499 + "y", 0.8, [(400, 500)], [(400, 500)]),
        (None, "", 1.0, [], []),
        ("Text.", None, 0.0, [(0, 5)], []),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "old string, new string"
    )
    compared_df = compare_versions(pairs_df, "old", {"change": "new"})
    result_df = compared_df.select(
        "old", "new", "change.likeness", "change.removed", "change.added"
    )
    assert list(map(tuple, result_df.collect())) == cases


def without(text: str, ranges: list) -> str:
    removed_indices = {index for start, end in ranges for index in range(start, end)}
    return "".join(
        char for index, char in enumerate(text) if index not in removed_indices
    )


def reference_similarity(left: str, right: str) -> float:
    left_leaves, right_leaves = (
        Counter(
            text[node.start : node.end]
            for node in build_tree(text).walk()
            if node.level == SENTENCE
        )
        for text in (left, right)
    )
    return (
        2 * len("".join((left_leaves & right_leaves).elements())) / len(left + right)
        if left + right
        else 1.0
    )


passages = st.lists(
    st.sampled_from(["Aa. ", "Bb. ", "Cc.\n", "Dd!\n\n", "é"]), max_size=40
).map("".join)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(passages, passages, passages, passages)
def test_texts_are_equal_after_removing_edit_ranges(prefix, old, new, suffix):
    old_text = prefix + old + suffix
    new_text = prefix + new + suffix
    removed, added = diff_trees(build_tree(old_text), build_tree(new_text))
    assert without(old_text, removed) == without(new_text, added)
    assert bool(removed or added) == (old_text != new_text)


def test_compare_versions_matches_leaf_level_reference(spark, corpus):
    docs_df = read_documents(spark, corpus.folder).selectExpr(
        "*", "replace(text, 'ka ', 'x. ') AS edited"
    )
    compared_df = compare_versions(docs_df, "text", {"edits": "edited"})
    assert compared_df.count() == len(corpus.docs)
    assert {*compared_df.columns} == {*docs_df.columns, "fingerprint", "edits"}
    for text, edited, edits in compared_df.fillna("", ["text", "edited"])[
        "text", "edited", "edits"
    ].collect():
        assert without(text, edits.removed) == without(edited, edits.added)
        assert edits.likeness == reference_similarity(text, edited)


def test_insertion_into_unpunctuated_text_changes_one_leaf():
    rng = random.Random(1)
    text = "".join(chr(0x4E00 + rng.randrange(2_000)) for _ in range(5_199))
    assert reference_similarity(text, f"新{text}") > 0.95
    ((start, end),), _ = diff_trees(build_tree(text), build_tree(f"新{text}"))
    assert start == 0 and end <= 200


def test_finds_changed_paragraphs_from_stored_fingerprints(spark):
    old_df = fingerprint_documents(make_df(spark, make_docs(["a\nb\nc", "same"]))).drop(
        "text"
    )
    new_df = fingerprint_documents(
        make_df(spark, make_docs(["a\nB!\nc", "same", "new"]))
    ).drop("text")
    assert_rows_equal(find_changed_paragraphs(old_df, new_df), [(0, 2, 5), (2, 0, 3)])
    assert_rows_equal(
        find_changed_paragraphs(old_df.union(old_df), new_df.union(new_df)),
        [(0, 2, 5), (2, 0, 3)] * 2,
    )
    assert find_changed_paragraphs(old_df.limit(0), new_df).count() == 5
    assert find_changed_paragraphs(old_df, new_df.limit(0)).isEmpty()
