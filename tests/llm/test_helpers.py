"""Tests for row keys, array and batch helpers, and sharded duplicate key detection."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ambulytics.llm import census
from ambulytics.llm.arrays import Words, mix64
from ambulytics.llm.documents import to_keyed_rows
from ambulytics.llm.workers import (
    BATCH_BYTES_SETTING,
    CHUNK_BYTES,
    in_small_batches,
    split_batch,
)
from ambulytics.sources.scratch import materialize
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.made_up import words


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aaab\x00é \n\x0b\x1c\xa0", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    parsed_words = Words.of(pa.array(["skipped", *texts]).slice(1))
    expected = [word for text in texts for word in words(text)]
    hashes = parsed_words.hashes().tolist()
    assert parsed_words.counts.tolist() == [len(words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_deduplicate_then_join_on_key_shuffles_each_side_once(odd_docs, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    keys_df = materialize(to_keyed_rows(odd_docs).select("key"))
    joined_df = (
        to_keyed_rows(odd_docs)
        .dropDuplicates(["key"])
        .join(keys_df, "key")
        .select("row.*")
    )
    assert get_physical_plan(joined_df, "simple").count("Exchange") == 2
    assert_rows_equal(joined_df, odd_docs.collect())


def test_split_batch_preserves_rows_and_limits_chunk_size():
    texts = ["x" * (CHUNK_BYTES // 3)] * 7 + [None, "y" * 3 * CHUNK_BYTES, ""]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batch(pa.record_batch({"text": texts}))
    ]
    assert sum(chunks, []) == texts and max(map(len, chunks)) <= 4


def test_batch_size_limit_is_scoped_to_call_and_respects_session_config(
    spark, configure
):
    def measure_batches(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes(df):
        return max(df.mapInArrow(measure_batches, "n_bytes long").collect()).n_bytes

    texts_df = spark.range(40, numPartitions=1).selectExpr(
        f"rpad(id, {CHUNK_BYTES // 8}) AS text"
    )
    assert (
        in_small_batches(get_max_batch_bytes)(texts_df)
        < 2 * CHUNK_BYTES
        < get_max_batch_bytes(texts_df)
    )
    configure(BATCH_BYTES_SETTING, 3 * CHUNK_BYTES)
    assert in_small_batches(get_max_batch_bytes)(texts_df) > 2 * CHUNK_BYTES


def test_hot_key_does_not_skew_shards():
    dtype = census.record_dtype(owner=np.int64)
    owners = np.arange(9_000)
    keys = mix64(np.where(owners % 3 == 0, 0, owners))
    keys[8_999] = keys[1]
    halves = (slice(0, 4_500), slice(4_500, None))
    packed_table = pa.Table.from_batches(
        [census.pack(keys[h], dtype, 10, owner=owners[h]) for h in halves]
    )
    shards = [
        census.unpack(packed_table.filter(packed_table["shard"].to_numpy() == n), dtype)
        for n in range(10)
    ]
    assert max(len(records) for records, _ in shards) < 1_100
    duplicate_key_owners = np.concatenate(
        [records["owner"][is_duplicate] for records, is_duplicate in shards]
    )
    assert sorted(duplicate_key_owners) == sorted([*range(0, 9_000, 3), 1, 8_999])


def test_key_repeated_in_one_chunk_matches_single_occurrence_in_another():
    dtype = census.record_dtype(owner=np.int64)
    packed_batches = [
        census.pack(mix64(np.array(keys)), dtype, 1, owner=np.array(owners))
        for keys, owners in (([7, 7, 8], [1, 2, 3]), ([7, 9], [4, 5]))
    ]
    records, is_duplicate = census.unpack(pa.Table.from_batches(packed_batches), dtype)
    assert sorted(records["owner"][is_duplicate]) == [1, 2, 4]
