"""Score documents with a sharded language model that may be too large for a single machine.

For each model slice, documents are grouped into bundles and their n-grams are joined to the model
shards, which return partial sums. Only those sums are retained between slices. Two bounded-size tables
are broadcast to reduce the size and skew of the join: a Bloom filter drops most n-grams that are not in
the model, and the most frequent n-grams, which would cause hot shards, are looked up map-side. Neither
affects the scores; a model that outgrows them only produces a larger join.
"""

import math
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.llm.arrays import lengths_to_offsets
from ambulytics.llm.documents import row_key, text_or_empty
from ambulytics.llm.kneser_ney import (
    NATS_PER_UNIT,
    SliceNgrams,
    LanguageModel,
    VocabularySlice,
    hash_ngrams,
)
from ambulytics.llm.packs import (
    PACK_SCHEMA,
    partition_records,
    pack,
    pack_rows,
    to_records,
    hash_to_shard,
    unpack,
    unpack_all,
)
from ambulytics.llm.workers import (
    in_small_batches,
    map_and_combine_chunks,
    map_groups,
    map_rows,
)
from ambulytics.sources.scratch import materialize, materialized

_BLOOM_FILTER_WORDS = 2**20
# Offsets of the 6-bit fields in an n-gram's hash. Each field selects one bit in a Bloom filter word.
_BLOOM_FILTER_SHIFTS = (0, 6, 12)
# Shard even small models, since this adds parallelism without replicating the model.
_MIN_SHARDS = 16
_TEXT_BYTES_PER_TASK = 32 * 1024**2

_BUNDLE_PACK_SCHEMA = f"{PACK_SCHEMA}, bundle long"
# Sentinel shard id for the manifest row, which lists a bundle's texts.
_MANIFEST_SHARD = -1


@in_small_batches
@materialized
def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_frequent: int = 2**22,
    shard_grams: int = 250_000,
) -> DataFrame:
    """Compute ``log_perplexity`` per distinct row ``key``, in nats per token including the end token.

    The score is null if the model had no training data. At most ``max_frequent`` n-grams are broadcast,
    and each model shard holds about ``shard_grams``. Shards are replicated until there are enough
    tasks for the corpus, so task size is independent of both model size and corpus size.
    """
    texts = docs.select(text_or_empty().alias("text"), row_key(docs).alias("key"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(_MIN_SHARDS, math.ceil(model.n_grams / model.n_slices / shard_grams))
    n_replicas = max(
        1, math.ceil(n_bytes / model.n_slices / _TEXT_BYTES_PER_TASK / n_shards)
    )
    # Fewer than k n-grams can each account for more than 1/k of all occurrences.
    frequency_threshold = max(1, model.occurrences // max_frequent)

    # Sort so that a retried task builds the same bundles regardless of input row order.
    texts = texts.sortWithinPartitions("key.content", "key.doc_id")
    slice_sums = [
        _sum_slice_weights(
            texts, weights, model.order, part, frequency_threshold, n_shards, n_replicas
        )
        for part, weights in model.slices(n_shards)
    ]
    # Duplicate rows scale both sums equally, so the ratio is unaffected.
    weight_per_token = F.sum("weight") / F.sum("n_tokens") + F.lit(
        model.unseen_weight()
    )
    log_perplexity = (-NATS_PER_UNIT * weight_per_token).alias("log_perplexity")
    return reduce(DataFrame.union, slice_sums).groupBy("key").agg(log_perplexity)


def _sum_slice_weights(
    texts: DataFrame,
    weights: DataFrame,
    order: int,
    part: VocabularySlice,
    frequency_threshold: int,
    n_shards: int,
    n_replicas: int,
) -> DataFrame:
    """Sum each text's ``weight`` over one model slice. Only the first slice counts tokens."""
    summary = texts.sparkSession.sparkContext.broadcast(
        _build_weight_summary(weights, frequency_threshold, n_shards)
    )
    lookup_local = partial(
        _lookup_local_weights, order=order, part=part, summary=summary
    )
    requests = map_and_combine_chunks(
        texts,
        lookup_local,
        partial(_build_lookup_requests, n_shards=n_shards),
        _BUNDLE_PACK_SCHEMA,
        2 * part.n_slices,
    )

    first_task = F.col("shard").cast("long") * n_replicas
    manifest_task = F.pmod("bundle", F.lit(n_shards * n_replicas))
    replica_task = first_task + F.pmod("bundle", F.lit(n_replicas))
    requests = requests.withColumn(
        "task",
        F.when(F.col("shard") == _MANIFEST_SHARD, manifest_task).otherwise(
            replica_task
        ),
    )
    shards = weights.withColumn(
        "task", F.explode(F.sequence(first_task, first_task + n_replicas - 1))
    )
    responses = (
        requests.groupBy("task")
        .cogroup(shards.groupBy("task"))
        .applyInArrow(_resolve_lookup_requests, _BUNDLE_PACK_SCHEMA)
    )
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, n_tokens long, weight long"
    )
    sums = materialize(map_groups(responses, "bundle", _merge_lookup_responses, schema))
    summary.destroy()
    return sums


class _WeightTable:
    """Hash table of n-gram weights. Weights are integer-valued, so floating-point sums are exact."""

    def __init__(self, packs: pa.Table):
        ngrams, weights = (
            unpack_all(packs)[:2] if packs.num_rows else np.zeros((2, 0), np.uint64)
        )
        self._grams = pd.Index(ngrams)
        self._weights = np.append(weights.view(float), 0)

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's weight (0 if missing) and a mask of the n-grams found."""
        indices = self._grams.get_indexer(ngrams)
        return self._weights[indices], indices >= 0


def _build_weight_summary(
    weights: DataFrame, frequency_threshold: int, n_shards: int
) -> tuple[_WeightTable, np.ndarray]:
    """Build a table of frequent n-grams and a Bloom filter of all n-grams, with one segment per shard."""
    segment_width = max(1, _BLOOM_FILTER_WORDS // n_shards)

    def summarize_shard(row: dict) -> pa.Table:
        ngrams, _, occurrences = records = unpack(row["records"])
        segment = np.zeros(segment_width, np.uint64)
        np.bitwise_or.at(
            segment,
            hash_to_shard(ngrams, n_shards * segment_width) % segment_width,
            _bloom_filter_bits(ngrams),
        )
        frequent = pack_rows(
            [row["shard"]], [pack(records[:2, occurrences > frequency_threshold])]
        )
        return frequent.append_column("stretch", pa.array([segment.tobytes()]))

    shard_summaries = map_rows(
        weights, summarize_shard, f"{PACK_SCHEMA}, stretch binary"
    ).toArrow()
    bloom_filter = np.zeros((n_shards, segment_width), np.uint64)
    for shard, segment in zip(
        shard_summaries["shard"].to_pylist(), shard_summaries["stretch"].to_pylist()
    ):
        bloom_filter[shard] = np.frombuffer(segment, np.uint64)
    return _WeightTable(shard_summaries), bloom_filter.ravel()


def _bloom_filter_bits(ngrams: np.ndarray) -> np.ndarray:
    return reduce(
        np.bitwise_or,
        [np.uint64(1) << (ngrams >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS],
    )


def _may_contain(bloom_filter: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    bits = _bloom_filter_bits(ngrams)
    return bloom_filter.take(hash_to_shard(ngrams, len(bloom_filter))) & bits == bits


def _lookup_local_weights(
    piece: pa.RecordBatch, order: int, part: VocabularySlice, summary: Broadcast
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a manifest of map-side weights per text, and the unresolved (n-gram, text index) pairs."""
    frequent, bloom_filter = summary.value
    slice_ngrams = SliceNgrams(piece["text"], order, part, lead=min(1, order - 1))
    local_weights = np.zeros(piece.num_rows)
    unresolved = []
    for length in range(1, order + 1):
        text_idx, words = slice_ngrams.of_length(length)
        ngrams = hash_ngrams(words)
        candidate_idx = np.flatnonzero(_may_contain(bloom_filter, ngrams))
        weights, is_frequent = frequent.look_up(ngrams[candidate_idx])
        local_weights += np.bincount(text_idx[candidate_idx], weights, piece.num_rows)
        rare_idx = candidate_idx[~is_frequent]
        unresolved.append(to_records(ngrams[rare_idx], text_idx[rare_idx]))
    n_tokens = slice_ngrams.n_tokens * (part.number == 0)
    manifest = pa.record_batch(
        {
            "key": piece["key"],
            "n_tokens": n_tokens,
            "weight": local_weights.astype(np.int64),
        }
    )
    # Copy so that the texts, which share a buffer with their keys, can be freed.
    return manifest.take(np.arange(piece.num_rows)), np.hstack(unresolved)


def _build_lookup_requests(
    found: list[tuple[pa.RecordBatch, np.ndarray]], n_shards: int
) -> pa.Table:
    """Build a bundle's manifest and one request per shard needed. Requests identify texts by manifest index."""
    manifests, unresolved = zip(*found)
    for records, offset in zip(
        unresolved,
        lengths_to_offsets([len(manifest) for manifest in manifests]).tolist(),
    ):
        records[1] += offset
    unresolved = np.hstack(unresolved)
    manifest = pa.Table.from_batches(manifests).combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, manifest.schema) as writer:
        writer.write_table(manifest)
    content_hashes = manifest["key"].combine_chunks().field("content").to_numpy()
    bundle_id = int.from_bytes(
        sha256(content_hashes.tobytes()).digest()[:8], signed=True
    )
    manifest_row = pack_rows(
        [_MANIFEST_SHARD], [sink.getvalue().to_pybytes()], bundle=bundle_id
    )
    return pa.concat_tables(
        [
            manifest_row,
            partition_records(
                unresolved, hash_to_shard(unresolved[0], n_shards), bundle=bundle_id
            ),
        ]
    )


def _resolve_lookup_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Resolve each pack of n-grams to per-text weight sums. Manifest rows pass through unchanged."""
    weight_table = _WeightTable(shard)

    def sum_weights_by_text(packed: bytes) -> bytes:
        ngrams, text_idx = unpack(packed)
        weights = np.bincount(text_idx.view(np.int64), weight_table.look_up(ngrams)[0])
        nonzero_idx = np.flatnonzero(weights)
        return pack(to_records(np.diff(nonzero_idx, prepend=0), weights[nonzero_idx]))

    rows = zip(requests["shard"].to_pylist(), requests["records"])
    responses = [
        (
            packed.as_py()
            if shard_id == _MANIFEST_SHARD
            else sum_weights_by_text(packed.as_py())
        )
        for shard_id, packed in rows
    ]
    return requests.select(["shard", "bundle"]).add_column(
        1, "records", pa.array(responses, pa.binary())
    )


def _merge_lookup_responses(bundle: pa.Table) -> pa.Table:
    """Add the shards' partial sums to a bundle's manifest. If bundles are identical, the first gets all sums."""
    is_manifest = bundle["shard"].to_numpy() == _MANIFEST_SHARD
    serialized_manifests = bundle["records"].filter(is_manifest).to_pylist()
    manifest = pa.concat_tables(
        [pa.ipc.open_stream(payload).read_all() for payload in serialized_manifests]
    )
    weights = manifest["weight"].to_numpy().copy()
    for packed in bundle["records"].filter(~is_manifest):
        index_deltas, partial_sums = unpack(packed.as_py())
        weights[index_deltas.cumsum()] += partial_sums.view(float).astype(np.int64)
    return manifest.select(["key", "n_tokens"]).append_column(
        "weight", pa.array(weights)
    )
