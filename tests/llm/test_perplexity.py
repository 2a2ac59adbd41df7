"""Test the language model against a Kneser-Ney reference, and the classifier on held-out labels."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from ambulytics.llm.documents import read_labels
from ambulytics.llm.kneser_ney import discounts, train_language_model
from ambulytics.llm.packs import pack, to_records, unpack
from ambulytics.llm.perplexity import score_documents
from ambulytics.llm.quality_classifier import (
    TrainingSample,
    classify_quality,
    get_trusted_ids,
)
from ambulytics.llm.queries import perplexity_report
from tests.compare import assert_rows_equal
from tests.llm.made_up import Doc, make_df, make_docs, generate_text, words
from tests.work import measured_work

START, END = " start", " end"


class ReferenceLanguageModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            self.discounts[length] = (
                0,
                *discounts([[*counts.values()].count(n) for n in (1, 2, 3, 4)]),
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + words(text) + [END]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        next_word_counts = self.following.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not next_word_counts:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in next_word_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def log_perplexity(self, text: str | None) -> float:
        ngrams = self.grams(text)
        return -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)


def generate_zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60)))
        for _ in range(count)
    ]


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([5, 0, 0, 0]) == discounts([1, 1, 50, 1]) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize(("order", "max_frequent"), [(1, 20), (3, 1), (4, 300)])
def test_sharded_scores_match_reference_model(spark, order, max_frequent):
    training_texts = generate_zipf_texts(1, 80)
    reference_model = ReferenceLanguageModel(training_texts, order)
    context = ("w1",) * (order - 1)
    total_probability = sum(
        reference_model.probability((*context, word))
        for word in [*reference_model.following[()], "new"]
    )
    assert total_probability == pytest.approx(1)

    model = train_language_model(make_df(spark, make_docs(training_texts)), order)
    docs = make_docs(
        [*generate_zipf_texts(2, 40), *training_texts[:5], None, "all new words"]
    )
    scores_df = score_documents(
        make_df(spark, docs + docs[:3]), model, max_frequent, shard_grams=300
    )
    expected = {doc.doc_id: reference_model.log_perplexity(doc.text) for doc in docs}
    actual = dict(scores_df.select("key.doc_id", "log_perplexity").collect())
    assert actual == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("order", [2, 3])
def test_model_slicing_and_shard_replication_do_not_change_scores(
    spark, monkeypatch, order
):
    training_texts = generate_zipf_texts(1, 80)
    docs = make_docs([*generate_zipf_texts(2, 40), *generate_zipf_texts(1, 5), None])
    trusted_df = make_df(spark, make_docs(training_texts))
    docs_df = make_df(spark, docs)

    def compute_scores(df, n_slices) -> dict:
        scores_df = score_documents(
            df, train_language_model(trusted_df, order, n_slices), max_frequent=50
        )
        return dict(scores_df.select("key.doc_id", "log_perplexity").collect())

    baseline_scores = compute_scores(docs_df, 1)
    monkeypatch.setattr("ambulytics.llm.perplexity._TEXT_BYTES_PER_TASK", 40)
    assert compute_scores(docs_df.union(docs_df), 3) == baseline_scores
    reference_model = ReferenceLanguageModel(training_texts, order)
    assert baseline_scores == pytest.approx(
        {doc.doc_id: reference_model.log_perplexity(doc.text) for doc in docs}, abs=1e-5
    )


def test_slices_partition_weights_and_are_materialized_one_at_a_time(spark):
    model = train_language_model(
        make_df(spark, make_docs(generate_zipf_texts(1, 80))), n_slices=2
    )
    files, ngram_hashes = [], []
    for _, packs_df in model.slices(n_shards=3):
        assert not any(file.exists() for file in files)
        files = [Path(urlparse(uri).path) for uri in packs_df.inputFiles()]
        assert files and all(file.exists() for file in files)
        ngram_hashes += [
            ngram_hash
            for row in packs_df.collect()
            for ngram_hash in unpack(row.records)[0].view(np.int64).tolist()
        ]
    # The sequences of one and two start tokens are stored as contexts but not counted as n-grams.
    assert len(ngram_hashes) == len(set(ngram_hashes)) == model.n_grams + 2
    weights = dict(model.weights.select("gram", "weight").collect())
    assert weights.pop(0) == model.unseen_weight() and set(weights) == set(ngram_hashes)


def test_does_not_shuffle_individual_ngrams_or_untrusted_texts(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Both the trusted and the junk texts are synthetic.
    trusted_texts = [generate_text(seed, 1_000) for seed in range(20)]
    junk_texts = [random.Random(seed).randbytes(200_000).hex() for seed in range(20)]
    docs_df = make_df(spark, make_docs([*trusted_texts, *junk_texts]))
    with measured_work(spark) as metrics:
        rows = classify_quality(docs_df, docs_df.filter("doc_id < 20")).collect()
    assert (
        sorted(row.doc_id for row in rows if row.trained_on) == list(range(20))
        and len(rows) == 40
    )
    assert (
        metrics.rows_shuffled + metrics.rows_written
        < sum(len(words(text)) for text in trusted_texts) / 4
    )
    assert metrics.bytes_shuffled < sum(map(len, junk_texts)) / 2


@pytest.mark.parametrize("size", [0, 1, 500])
@pytest.mark.parametrize("n_words", [0, 1, 4])
def test_pack_unpack_round_trip(size, n_words):
    rng = np.random.default_rng(size)
    hashes = rng.integers(2**64, size=size, dtype=np.uint64)
    weights = rng.normal(size=size)
    fields = (hashes, np.arange(size), np.zeros(size, int), weights)
    *int_fields, float_bits = unpack(pack(to_records(*fields), n_words))
    assert [field.tolist() for field in (*int_fields, float_bits.view(float))] == [
        field.tolist() for field in fields
    ]


def test_rejects_junk_and_keeps_clean_text_on_held_out_labels(spark, large_warehouse):
    held_out_df = perplexity_report(spark, large_warehouse).filter("NOT trained_on")
    rows = held_out_df.join(read_labels(spark, large_warehouse), "doc_id").collect()
    kept_by_label = {
        label: [row.kept for row in rows if row.quality == label] for label in (0, 1)
    }
    assert (
        sum(kept_by_label[1]) / len(kept_by_label[1]) > 0.98
        and sum(kept_by_label[0]) / len(kept_by_label[0]) < 0.3
    )
    assert (
        len({row.max_perplexity for row in rows})
        == len({row.lang for row in rows})
        == 4
    )


@pytest.mark.parametrize("name", ["odd_corpus", "empty_corpus"])
def test_classifies_every_row(spark, request, name):
    corpus = request.getfixturevalue(name)
    report = perplexity_report(spark, corpus.folder)
    expected = [(doc.doc_id, doc.lang, bool(words(doc.text))) for doc in corpus.docs]
    assert_rows_equal(
        report.selectExpr("doc_id", "lang", "perplexity IS NOT NULL"), expected
    )
    assert report.filter("kept IS NULL OR (kept AND perplexity IS NULL)").isEmpty()


def test_rare_language_falls_back_to_corpus_threshold(spark):
    # Both the clean and the junk texts are synthetic.
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["sun", "rain", "wind", "snow"], k=30)) for _ in range(62)
    ]
    junk_text = " ".join(f"zq{n}" for n in range(30))
    rare_lang_docs = [
        Doc(60, texts[60], lang="xx"),
        Doc(61, junk_text, lang="xx"),
        Doc(62, junk_text, lang=None),
    ]
    docs_df = make_df(
        spark, [*make_docs(texts[:60]), *rare_lang_docs, Doc(63, texts[61], lang="yy")]
    )
    classified_df = classify_quality(
        docs_df, docs_df.filter("doc_id < 30 OR doc_id = 63"), order=1
    )
    assert_rows_equal(
        classified_df.filter("doc_id >= 60 AND max_perplexity IS NOT NULL").select(
            "doc_id", "kept"
        ),
        [(60, True), (61, False), (62, False), (63, True)],
    )


def test_thresholds_and_decisions_match_exact_quantile_reference(spark):
    texts = iter(generate_zipf_texts(3, 300))
    lang_counts = {"en": 150, "de": 20, "fr": 19, None: 1}
    langs = [lang for lang, n_docs in lang_counts.items() for _ in range(n_docs)]
    docs = [
        Doc(n, f"{next(texts)} new{n}{' odd' * (lang != 'en')}", lang)
        for n, lang in enumerate(langs)
    ]
    docs_df = make_df(spark, docs)
    rows = classify_quality(
        docs_df, docs_df.filter("doc_id < 50"), order=1, reach=1.0
    ).collect()

    def compute_quartiles(langs) -> np.ndarray:
        scores = [
            math.log(row.perplexity)
            for row in rows
            if row.lang in langs and row.doc_id >= 50
        ]
        return np.quantile(scores, [0.25, 0.5, 0.75], method="inverted_cdf")

    for row in rows:
        n_held_out = 100 if row.lang == "en" else lang_counts[row.lang]
        smoothed_quartiles = np.average(
            [compute_quartiles([row.lang]), compute_quartiles(lang_counts)],
            0,
            [n_held_out**2, 400],
        )
        threshold = math.exp(
            smoothed_quartiles[1] + max(np.diff(smoothed_quartiles).min(), 0.1)
        )
        assert row.max_perplexity == pytest.approx(threshold) and row.kept == (
            row.perplexity <= threshold
        )
    assert {row.kept for row in rows} == {True, False}


def test_threshold_is_inclusive_even_in_tiny_corpus(spark):
    docs_df = make_df(spark, make_docs(["a a a b", "a a", "a b", "c d"]))
    held_out_df = classify_quality(
        docs_df, docs_df.filter("doc_id = 0"), order=1, reach=0.0
    ).filter("NOT trained_on")
    assert_rows_equal(
        held_out_df.selectExpr("doc_id", "perplexity = max_perplexity", "kept"),
        [(1, False, True), (2, True, True), (3, False, False)],
    )


def test_keeps_all_non_blank_documents_without_trusted_text(spark):
    docs_df = make_df(spark, make_docs(["some words", " "]))
    classified_df = classify_quality(docs_df, docs_df.limit(0), order=1).select(
        "doc_id", "perplexity", "kept"
    )
    assert_rows_equal(classified_df, [(0, None, True), (1, None, False)])


def test_model_trains_on_every_trusted_document(spark):
    # The texts are synthetic.
    texts = [f"common own{n}" for n in range(1_200)]
    docs_df = make_df(spark, make_docs([*texts, "common other"]))
    rows = (
        classify_quality(docs_df, docs_df.filter("doc_id < 1200"), order=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.trained_on for row in rows] == [True] * 1_200 + [False]
    expected = math.exp(ReferenceLanguageModel(texts, 1).log_perplexity(texts[0]))
    assert [row.perplexity for row in rows[:-1]] == pytest.approx(
        [expected] * 1_200, rel=1e-4
    )


def test_training_sample_uses_trusted_ids_and_respects_size_bounds(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, 0),
        (5, 0, 0),
    ]
    trusted_df = get_trusted_ids(
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )
    assert_rows_equal(trusted_df, [(1,), (2,)])
    ids_df = spark.range(1_000).toDF("doc_id")
    assert [
        TrainingSample(fraction, 20, 90).of(ids_df).count() for fraction in (0, 0.05, 1)
    ] == [20, 50, 90]
