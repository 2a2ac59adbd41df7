"""Test quality metrics against a Python reference, and rule thresholds against injected junk text."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from ambulytics.llm.documents import read_documents, read_labels
from ambulytics.llm.quality_rules import (
    FENCE_MULTIPLIER,
    RULES,
    QualityRule,
    drop_low_quality,
    fences,
    evaluate_quality,
    compute_quality_metrics,
    sketch_signals,
)
from ambulytics.llm.queries import quality_rule_report
from ambulytics.sources.scratch import materialize
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.made_up import Doc, make_df, make_docs, generate_text, words


def base_measures(doc: Doc) -> tuple:
    tokens, text = words(doc.text), doc.text or ""
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        doc.doc_id,
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def insert_symbols(text: str) -> str:
    return text.replace(" ", " | ")


def test_base_metrics_match_python_reference(spark, corpus):
    report = quality_rule_report(spark, corpus.folder)
    assert_rows_equal(
        report.drop("kept", "failed_rules"), map(base_measures, corpus.docs)
    )
    assert report.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_base_rules_at_boundary_values(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    repeat_template = "a b c d e f g h i {} a b c d e f g h i"
    texts = [
        make_distinct_words(19),
        make_distinct_words(20),
        repeat_template.format(make_distinct_words(42)),
        repeat_template.format(make_distinct_words(41)),
    ]
    evaluated_df = evaluate_quality(make_df(spark, make_docs(texts)))
    assert_rows_equal(
        evaluated_df.select("doc_id", "kept"),
        [(0, False), (1, True), (2, True), (3, False)],
    )


def test_thresholds_are_per_group_and_small_groups_fall_back_to_parent(spark):
    # The junk texts are synthetic.
    repeated_words_text = " ".join(
        word for word in words(generate_text("doubled", 30)) for _ in range(3)
    )
    docs = [
        *[Doc(n, generate_text(n, 60), "en", "news") for n in range(200)],
        *[
            Doc(1000 + n, insert_symbols(generate_text(n, 60)), "en", "tables")
            for n in range(55)
        ],
        *[
            Doc(2000 + n, insert_symbols(generate_text("flood", 60)), "en", "news")
            for n in range(600)
        ],
        Doc(3001, generate_text("shout", 60).upper(), "en", "news"),
        Doc(3002, repeated_words_text, "en", "news"),
        Doc(3003, insert_symbols(generate_text("rare source", 60)), "en", None),
        Doc(3004, insert_symbols(generate_text("rare language", 60)), None, "tables"),
        Doc(3005, generate_text("clean", 60), None, None),
    ]
    rejected_df = (
        evaluate_quality(make_df(spark, docs))
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    expected = dict.fromkeys([*range(2000, 2600), 3003, 3004], ["symbols"])
    assert dict(rejected_df.collect()) == expected | {
        3001: ["capitals"],
        3002: ["doubled_words"],
    }


def reference_signal(row, rule: QualityRule, noise_margin: int) -> float:
    return max(math.sqrt(row[rule.count]) + noise_margin, 0) ** 2 / row[rule.per]


def reference_outlier_bounds(
    metric_rows: list, lang: str | None, source: str | None, rule: QualityRule
) -> tuple[float, float]:
    lang_rows = [row for row in metric_rows if row.lang == lang]
    quartiles = None
    for rows in (
        metric_rows,
        lang_rows,
        [row for row in lang_rows if row.source == source],
    ):
        group_quartiles = np.quantile(
            [reference_signal(row, rule, 1) for row in rows],
            [0.25, 0.75],
            method="inverted_cdf",
        )
        quartiles = (
            group_quartiles
            if quartiles is None
            else np.average([group_quartiles, quartiles], 0, [len(rows) ** 2, 400])
        )
    q1, q3 = quartiles
    return q1 - FENCE_MULTIPLIER * (q3 - q1), q3 + FENCE_MULTIPLIER * (q3 - q1)


def test_outlier_bounds_and_decisions_match_exact_quantile_reference(spark, corpus):
    docs_df = read_documents(spark, corpus.folder)
    metrics_df = materialize(compute_quality_metrics(docs_df).drop("row"))
    rows = metrics_df.collect()
    distinct_rows = list(
        {(r.lang, r.source, r.text_hash): r for r in rows if not r.base_failed}.values()
    )
    groups = {(row.lang, row.source) for row in distinct_rows}
    expected = {
        group: [reference_outlier_bounds(distinct_rows, *group, rule) for rule in RULES]
        for group in groups
    }
    actual = dict(fences(sketch_signals(metrics_df)).collect())
    assert actual.keys() == groups and all(
        np.allclose(actual[group], expected[group]) for group in groups
    )

    def is_kept(row) -> bool:
        return not row.base_failed and all(
            reference_signal(row, rule, -1) <= high
            and (not rule.two_sided or reference_signal(row, rule, 1) >= low)
            for rule, (low, high) in zip(RULES, expected[row.lang, row.source])
        )

    assert_rows_equal(
        evaluate_quality(docs_df).select("doc_id", "kept"),
        [(row.doc_id, is_kept(row)) for row in rows],
    )


def make_text_with_hashes(seed: object, count: int) -> str:
    """Return a text with 10,000 non-whitespace characters, `count` of which are `#` symbols."""
    distinct_words = " ".join(f"{seed}w{i}".ljust(20, "x") for i in range(25))
    return f"{distinct_words} {'#' * count}{'y' * (9_500 - count)}"


def test_sources_with_same_median_and_different_spread_get_different_thresholds(spark):
    docs = [
        *[
            Doc(n, make_text_with_hashes(n, 400 + n // 20), source="even")
            for n in range(-100, 101)
        ],
        *[
            Doc(1000 + n, make_text_with_hashes(1000 + n, 400 + 3 * n), source="varied")
            for n in range(-100, 101)
        ],
        *[
            Doc(5000, make_text_with_hashes("same", 1_200), source=source)
            for source in ("even", "varied")
        ],
    ]
    rejected_df = evaluate_quality(make_df(spark, docs)).filter("NOT kept")
    assert_rows_equal(rejected_df.select("doc_id", "source"), [(5000, "even")])


@pytest.mark.parametrize("n_clean", [5, 48, 49])
def test_rejects_junk_regardless_of_corpus_size(spark, n_clean):
    texts = [
        insert_symbols(generate_text("junk", 60)),
        *[generate_text(seed, 60) for seed in range(n_clean)],
    ]
    assert_rows_equal(
        evaluate_quality(make_df(spark, make_docs(texts)))
        .filter("NOT kept")
        .select("doc_id"),
        [(0,)],
    )


def test_outlier_bound_is_inclusive(spark):
    docs_df = make_df(
        spark,
        make_docs(
            make_text_with_hashes(n, count) for n, count in enumerate([4, 5, *[0] * 10])
        ),
    )
    evaluated_df = evaluate_quality(
        docs_df, [QualityRule("symbols", "n_symbols", "word_chars")]
    )
    assert_rows_equal(evaluated_df.filter("NOT kept").select("n_symbols"), [(5,)])


def test_rejects_labelled_junk_and_keeps_clean_text(spark, large_warehouse):
    evaluated_df = quality_rule_report(spark, large_warehouse).filter("NOT base_failed")
    rows = evaluated_df.join(read_labels(spark, large_warehouse), "doc_id").collect()
    keep_rate_by_label = {
        label: np.mean([row.kept for row in rows if row.quality == label])
        for label in (0, 1)
    }
    assert keep_rate_by_label[0] < 0.02 and keep_rate_by_label[1] > 0.995


def test_merged_sketches_match_sketch_of_combined_data(spark):
    metrics_df = compute_quality_metrics(
        make_df(spark, make_docs(generate_text(seed, 40) for seed in range(70)))
    )
    partial_sketches = [
        sketch_signals(metrics_df.filter(f"doc_id % 2 = {parity}")) for parity in (0, 1)
    ]
    merged_bounds = fences(partial_sketches[0].union(partial_sketches[1])).collect()
    assert (
        merged_bounds
        == fences(sketch_signals(metrics_df)).collect()
        != fences(partial_sketches[0]).collect()
    )


def test_drop_low_quality_returns_passing_rows_unchanged(odd_docs, odd_corpus):
    passing_texts = {doc.text for doc in odd_corpus.docs if not base_measures(doc)[-1]}
    expected = [
        row
        for row in odd_docs.collect()
        if row.text in passing_texts and not row.text.isupper()
    ]
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert_rows_equal(filtered_df, expected)


def test_metrics_plan_has_no_python_udf_or_shuffle(odd_docs):
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(compute_quality_metrics(odd_docs))
    )
