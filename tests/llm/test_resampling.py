"""Test importance resampling against SQL and Python references, and its hash table under collisions."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ambulytics import plain_sql
from ambulytics.llm.ngram_table import Ngrams, NgramTable, xxh64
from ambulytics.llm.queries import resampling_report
from ambulytics.llm.resampling import (
    FeatureConfig,
    draw_documents,
    filter_drawn_documents,
    add_importance_weights,
)
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.made_up import Doc, make_df, make_docs, generate_text


def extract_ngrams(text: str | None, max_words: int) -> list[bytes]:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    sizes = range(1, max_words + 1)
    return [
        b" ".join(words[start : start + n])
        for start in range(len(words))
        for n in sizes
        if start + n <= len(words)
    ]


def test_report_matches_sql_reference(spark, corpus):
    report = resampling_report(spark, corpus.folder)
    assert_matches_sql(
        report, corpus.folder, plain_sql.load_statement("resampling_report")
    )


def test_xxh64_matches_xxhash_library_across_input_lengths():
    data = np.random.default_rng(1).integers(0, 256, 140, dtype=np.uint8)
    sizes = np.arange(71)
    expected = [
        xxhash.xxh64_intdigest(data[size : 2 * size].tobytes()) for size in sizes
    ]
    assert xxh64(data, sizes, sizes).tolist() == expected


@pytest.mark.parametrize(
    "hashing", [xxh64, lambda data, starts, _: np.full(len(starts), 2**64 - 1)]
)
@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aaaaaaaaAb0é _\x00", max_size=60), min_size=1), st.integers(1, 3)
)
def test_ngrams_share_slot_if_and_only_if_equal(hashing, texts, max_words):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("ambulytics.llm.ngram_table.xxh64", hashing)
        table = NgramTable.of(
            Ngrams.of(pa.array(["skipped", *texts]).slice(1), max_words), 97
        )
    expected = [ngram for text in texts for ngram in extract_ngrams(text, max_words)]
    assert table.bucket[table.slot].tolist() == [
        zlib.crc32(ngram) % 97 for ngram in expected
    ]
    assert table.count[table.slot].tolist() == [
        expected.count(ngram) for ngram in expected
    ]


def test_weights_with_trigram_features_match_python_reference(odd_corpus, odd_docs):
    feature_config = FeatureConfig(max_words=3, n_buckets=501)
    buckets_per_doc = [
        [zlib.crc32(ngram) % 501 for ngram in extract_ngrams(doc.text, 3)]
        for doc in odd_corpus.docs
    ]
    corpus_counts = Counter(bucket for buckets in buckets_per_doc for bucket in buckets)
    target_counts = Counter(
        b
        for doc, buckets in zip(odd_corpus.docs, buckets_per_doc)
        if doc.lang == "de"
        for b in buckets
    )
    size_ratio = (corpus_counts.total() + 501) / (target_counts.total() + 501)
    log_ratios = [
        math.floor(
            1000
            * math.log(size_ratio * (target_counts[b] + 1) / (corpus_counts[b] + 1))
        )
        for b in range(501)
    ]
    sample_df = draw_documents(
        odd_docs, odd_docs.filter("lang = 'de'"), features=feature_config
    )
    assert_rows_equal(
        sample_df.select("doc_id", "n_words", "n_features", "weight"),
        [
            (
                doc.doc_id,
                len(extract_ngrams(doc.text, 1)),
                len(buckets),
                sum(log_ratios[b] for b in buckets),
            )
            for doc, buckets in zip(odd_corpus.docs, buckets_per_doc)
        ],
    )


def test_sampling_prefers_documents_similar_to_target(spark):
    def generate_in_domain_text(seed: int) -> str:
        return generate_text(seed, 40).replace("a", "y").replace("e", "yy")

    docs_df = make_df(
        spark,
        make_docs(
            generate_in_domain_text(n) if n % 10 == 0 else generate_text(n, 40)
            for n in range(209)
        ),
    )
    target_df = make_df(
        spark, make_docs(generate_in_domain_text(-n) for n in range(1, 300))
    )
    selected_df = filter_drawn_documents(docs_df, draw_documents(docs_df, target_df))
    assert selected_df.columns == docs_df.columns
    assert [row.doc_id % 10 for row in selected_df.collect()] == [0] * 20


def test_duplicate_rows_and_ties_get_distinct_ranks(spark, monkeypatch):
    monkeypatch.setattr("ambulytics.llm.resampling._gumbel_noise", lambda seed: 0)
    docs_df = make_df(
        spark, [*[Doc(n, "a b") for n in (None, 7, 2, 2, 5)], Doc(1, "a"), Doc(0, None)]
    )
    sample_df = draw_documents(docs_df, docs_df.limit(0), percent=99, min_words=2)
    assert_rows_equal(
        sample_df.dropna(subset="rank").select("rank", "doc_id"),
        enumerate([2, 2, 5, 7], 1),
    )
    assert_rows_equal(
        filter_drawn_documents(docs_df, sample_df).select("doc_id"),
        [(2,), (2,), (5,), (7,)],
    )


def test_multi_megabyte_word_is_one_feature_and_other_columns_are_preserved(
    spark, odd_docs
):
    log_ratios = np.arange(10_000)
    word = "é" * 2_000_000
    weighted_df = add_importance_weights(
        make_df(spark, make_docs([f"{word} {word}"])), log_ratios
    )
    assert_rows_equal(
        weighted_df.select("n_features", "weight"),
        [(2, 2 * (zlib.crc32(word.encode()) % 10_000))],
    )
    assert add_importance_weights(odd_docs, log_ratios).columns == [
        *odd_docs.columns,
        "n_features",
    ]
