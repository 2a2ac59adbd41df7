"""Test encoding, decoding and token counting against the tokenizers library."""

import json
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ambulytics.llm.bpe import BpeCodec, decode, encode
from ambulytics.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    encoding_report,
    token_count_report,
)
from ambulytics.llm.token_counts import TokenCounter
from ambulytics.llm.tokenizer import (
    GONE,
    ChunkCache,
    MergeTable,
    Vocabulary,
    get_tokenizer_path,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.made_up import digest

EDGE_CASE_STRINGS = [*" \n\t\r\x1c\x85\xa0 ᠎   　'sé́Σ1.,", "'re", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join),
    min_size=1,
)


def vocabulary(name: str) -> Vocabulary:
    return Vocabulary(Path(get_tokenizer_path(name)).read_bytes())


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def encoder() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(ENCODING_TOKENIZER))


@pytest.fixture(scope="module")
def word_encoder() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def codec() -> BpeCodec:
    return BpeCodec(vocabulary(ENCODING_TOKENIZER))


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(vocabulary(COUNTING_TOKENIZER))


def test_encoding_report_matches_reference_tokenizer(spark, corpus, encoder):
    encoded = reference_token_ids(encoder, [doc.text for doc in corpus.docs])
    expected = [
        (
            doc.doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(encoder.decode(ids, False)),
        )
        for doc, ids in zip(corpus.docs, encoded)
    ]
    report_df = encoding_report(spark, corpus.folder)
    assert get_physical_plan(report_df, "simple").count("EvalPython") == 1
    assert_rows_equal(report_df, expected)


def test_token_counts_match_reference_tokenizer(spark, corpus, word_encoder):
    counts = map(
        len, reference_token_ids(word_encoder, [doc.text for doc in corpus.docs])
    )
    expected = [
        (doc.doc_id, len((doc.text or "").encode()), count, count > 2048)
        for doc, count in zip(corpus.docs, counts)
    ]
    assert_rows_equal(token_count_report(spark, corpus.folder), expected)


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_arbitrary_text_matches_reference_tokenizer(
    codec, counter, encoder, word_encoder, texts
):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference_token_ids(encoder, texts)
    assert codec.decode(ids).to_pylist() == texts
    assert counter.count(pa.array(texts)).tolist() == list(
        map(len, reference_token_ids(word_encoder, texts))
    )


def test_multi_megabyte_word_matches_reference_tokenizer(
    codec, counter, encoder, word_encoder
):
    texts = [
        "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=2_000_000))
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        encoder, texts
    )
    assert counter.count(pa.array(texts)).tolist() == list(
        map(len, reference_token_ids(word_encoder, texts))
    )


def test_pair_compatibility_check_matches_bpe_merge(codec):
    vocab = vocabulary(ENCODING_TOKENIZER)
    rng, tokens = random.Random(1), list(vocab.ids)
    repeated_char_tokens = [
        token for token in tokens if set(token) in ({"a"}, {"."}, {"-"}, {"0"})
    ]
    pairs = [
        *product(repeated_char_tokens, repeated_char_tokens),
        *[rng.choices(tokens[: 10**n], k=2) for n in (3, 4, 5) * 4_000],
    ]

    def is_compatible(left: str, right: str) -> bool:
        symbols = [vocab.ids[symbol] for symbol in left + right]
        vocab.merges.apply(symbols)
        return [symbol for symbol in symbols if symbol != GONE] == [
            vocab.ids[left],
            vocab.ids[right],
        ]

    left_ids, right_ids = np.array(
        [[vocab.ids[token] for token in pair] for pair in pairs]
    ).T
    assert codec.pairs.compatible(left_ids, right_ids).tolist() == [
        is_compatible(*pair) for pair in pairs
    ]


def test_only_words_with_incompatible_pairs_fall_back_to_merging(
    codec, encoder, monkeypatch
):
    merge_calls, original_apply = [], MergeTable.apply
    monkeypatch.setattr(
        MergeTable, "apply", lambda *args: merge_calls.append(original_apply(*args))
    )
    texts = [
        "tokenization",
        "the",
        "thereabouts",
        "kalominesu",
        "understandingly",
        "bananarama",
    ]
    tokens, word_indices = codec.trie.longest_matches(texts)
    expected = reference_token_ids(encoder, texts)
    n_mismatches = sum(
        tokens[word_indices == i].tolist() != ids for i, ids in enumerate(expected)
    )
    assert [
        np.frombuffer(ids, np.int32).tolist() for ids in codec.encode_words(texts)
    ] == expected
    assert 0 < n_mismatches == len(merge_calls) < len(texts)


def test_merges_apply_by_rank_then_left_to_right():
    symbols = [1, 1, 1, 2, 1, 1, 1]
    assert MergeTable([(1, 2, 3), (1, 1, 4), (4, 3, 5)]).apply(symbols) == 4
    assert symbols == [5, GONE, GONE, GONE, 4, GONE, 1]


def test_encode_decode_round_trip(odd_docs):
    path = get_tokenizer_path(ENCODING_TOKENIZER)
    rows = decode(encode(odd_docs, path), path).collect()
    assert all(
        row.decoded == (row.text or "") and row["a.b"] == "extra" for row in rows
    )


def test_decode_handles_invalid_ids(spark, encoder):
    truncated_emoji_ids = reference_token_ids(encoder, ["a🙂"])[0][:-1]
    invalid_ids = [None, [], [64, None, -1, 99_999, 65], truncated_emoji_ids]
    ids_df = spark.createDataFrame(zip(invalid_ids), "ids array<int>")
    decoded_df = decode(ids_df, get_tokenizer_path(ENCODING_TOKENIZER)).select(
        "decoded"
    )
    assert_rows_equal(
        decoded_df, [("",), ("",), ("ab",), (encoder.decode(truncated_emoji_ids),)]
    )


def test_unsupported_tokenizer_is_rejected_before_any_job_runs(odd_docs, tmp_path):
    definition = json.loads(Path(get_tokenizer_path(ENCODING_TOKENIZER)).read_bytes())
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        encode(odd_docs, (tmp_path / "random.json").as_uri())


def test_chunk_cache_evicts_entries_when_full():
    misses = []
    cache = ChunkCache(
        lambda chunks: misses.extend(chunks) or list(map(len, chunks)), max_chunks=2
    )
    assert cache([b"a", b"bb"]) + cache([b"bb", b"ccc"]) + cache([b"a", b"bb"]) == [
        1,
        2,
        2,
        3,
        1,
        2,
    ]
    assert misses == [b"a", b"bb", b"ccc", b"bb"]
