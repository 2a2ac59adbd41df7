"""Test the Jaccard similarity join against plain SQL and a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from ambulytics import plain_sql
from ambulytics.llm import verification
from ambulytics.llm.components import label_components
from ambulytics.llm.jaccard import (
    drop_near_duplicates,
    index_documents,
    near_duplicate_groups,
)
from ambulytics.llm.pigeonhole import JaccardThreshold, compute_signatures
from ambulytics.llm.queries import near_duplicate_report
from ambulytics.operators.graphs import connected_components
from ambulytics.sources.scratch import materialize
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.made_up import Doc, edited, make_df, make_docs, generate_text, words


def brute_force_similar_pairs(
    docs: list[Doc], width: int, threshold_percent: int
) -> list[tuple[int, int, float]]:
    def get_shingles(text: str) -> set[tuple]:
        tokens = words(text)
        return {
            tuple(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))
        }

    shingle_sets = [(doc.doc_id, get_shingles(doc.text)) for doc in docs]
    return [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
    ]


def reference_connected_components(
    nodes: list[int], edges: list[tuple]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_report_matches_plain_sql(spark, corpus):
    report_df = near_duplicate_report(spark, corpus.folder)
    assert_matches_sql(
        report_df, corpus.folder, plain_sql.load_statement("near_duplicate_report")
    )


@pytest.mark.parametrize(
    ("width", "percent", "tile_bytes"), [(5, 80, 4_000), (1, 35, 10**6)]
)
def test_finds_all_similar_pairs_across_bands_and_at_threshold(
    spark, width, percent, tile_bytes
):
    rng = random.Random(percent)
    base_words = words(generate_text("family", 400))
    texts = {
        *[
            " ".join(base_words[start : start + size])
            for size in range(1, 90, 2)
            for start in (0, 3)
        ],
        *[
            " ".join(base_words[100 : 100 + size])
            for size in (8, 9, 84, 104, 105, 132, 164)
        ],
        *[edited(" ".join(base_words[260:]), seed, seed % 9) for seed in range(60)],
        *[" ".join(rng.sample("abcdefghijkl", rng.randint(1, 12))) for _ in range(120)],
    }
    docs = make_docs(sorted(texts))
    expected = brute_force_similar_pairs(docs, width, percent)
    index = index_documents(
        make_df(spark, [*docs, Doc(999, docs[0].text)]), width, percent, tile_bytes
    )
    assert_rows_equal(index.membership().where("doc_id != first_id"), [(999, 0)])
    assert_rows_equal(index.links(), expected)
    components = dict(index.components().select("doc_id", "component_id").collect())
    assert components == reference_connected_components(
        [doc.doc_id for doc in docs], expected
    ) | {999: 0}


@pytest.mark.parametrize("n_pages", [500, 2_000])
def test_templated_pages_need_few_comparisons_and_none_repeat(
    spark, monkeypatch, n_pages
):
    slots = np.random.default_rng(1).integers(60, size=(n_pages, 8))
    slots[1:60:2, :4], slots[2:60:4, 4:] = slots[0:60:2, :4], slots[1:60:4, 4:]
    pages = np.tile(
        np.array([f"word{position}" for position in range(200)], object), (n_pages, 1)
    )
    pages[:, 10::25] = slots.astype(str)
    # Each slot appears in five of the 196 shingles, so pages are near duplicates if four slots match.
    match_counts = sum(values[:, None] == values for values in slots.T)
    expected = reference_connected_components(
        list(range(n_pages)), np.argwhere(match_counts >= 4).tolist()
    )

    recorded_pairs = []
    original_compared_pairs = verification.compared_pairs

    def spy_compared_pairs(*args):
        pairs_df = materialize(original_compared_pairs(*args))
        recorded_pairs.extend(
            frozenset(pair) for pair in pairs_df.select("a", "b").collect()
        )
        return pairs_df

    monkeypatch.setattr(verification, "compared_pairs", spy_compared_pairs)
    groups_df = near_duplicate_groups(make_df(spark, make_docs(map(" ".join, pages))))
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected
    assert 45 <= len(set(recorded_pairs)) == len(recorded_pairs) < n_pages / 2


def test_sets_differing_by_one_token_share_a_signature_in_every_segment():
    tokens = np.random.default_rng(1).integers(0, 2**64, 41, dtype=np.uint64)
    sizes = np.array([41, 40])
    signatures = compute_signatures(
        np.append(tokens, tokens[1:]), sizes, sizes, np.arange(2), JaccardThreshold(80)
    )
    larger, smaller = [group for _, group in signatures.to_pandas().groupby("node")]
    segment_signatures = set(smaller.signature[smaller.whole])
    assert (
        len(segment_signatures & set(larger.signature[larger.whole]))
        == len(segment_signatures) - 1
    )
    assert segment_signatures <= set(larger.signature)


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text("one", 200)
    other_text = generate_text("other", 200)
    expected = [
        Doc(3, edited(text, 1, 2)),
        Doc(None, other_text),
        Doc(3, "x"),
        Doc(8, None),
        Doc(9, None),
    ]
    duplicates = [Doc(5, text), Doc(None, text), Doc(4, text.upper()), *expected[:2]]
    result_df = drop_near_duplicates(make_df(spark, [*duplicates, *expected]))
    assert_rows_equal(result_df.drop("n_chars"), expected)


def test_small_graph_is_still_partitioned_and_merged(spark, monkeypatch):
    bridge_counts = []

    def spy_connected_components(bridges_df):
        bridge_counts.append(bridges_df.where("a != b").count())
        return connected_components(bridges_df)

    monkeypatch.setattr(
        "ambulytics.llm.components.connected_components", spy_connected_components
    )
    labels_df = label_components(spark.range(12).selectExpr("id AS a", "id + 1 AS b"))
    assert dict(labels_df.collect()) == dict.fromkeys(range(13), 0)
    assert any(bridge_counts)


def test_components_are_merged_across_tasks(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    labels_df = label_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=50
    )
    assert dict(labels_df.collect()) == reference_connected_components(
        [n for edge in edges for n in edge], edges
    )
