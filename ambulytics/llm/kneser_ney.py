"""An interpolated modified Kneser-Ney model of word n-grams (Chen and Goodman, 1998).

Each document is one sequence of words, padded with start tokens and terminated by an end token. All
out-of-vocabulary words share a single vocabulary entry.

The model has an additive form. A token's log probability is that of an unseen word, plus the log
backoff of each of its observed contexts, plus the gain of each of its observed n-grams over backing
off. An n-gram's ``weight`` is its gain plus its backoff as a context, so a document's log
probability is a sum over its n-grams to which each shard of the model can contribute independently.

The weights are several times larger than the training text, so they are computed and consumed one
slice at a time. A slice holds the contexts that end in one partition of the vocabulary, and depends on
other slices only for the discounts and the vocabulary. Within a slice, n-grams are sharded by their
last two words and contexts by their hash, so frequent words do not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.llm.arrays import GOLDEN_RATIO_64, Words, lengths_to_offsets, mix64
from ambulytics.llm.documents import text_or_empty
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
from ambulytics.session import default_setting
from ambulytics.sources.filesystem import locate
from ambulytics.sources.scratch import (
    materialize,
    materialized,
    create_scratch_folder,
    scratch_scope,
)

# Weights are quantized to integer multiples of this, so sums do not depend on the order of addition.
NATS_PER_UNIT = 1e-6

_START, _END = 1, 2
_EMPTY_NGRAM_HASH = 0
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# More slices use less disk space, but each one costs a pass over the texts.
_MAX_SLICES = 8
_TEXT_BYTES_PER_SLICE = 16 * 1024**2
_TEXT_BYTES_PER_SHARD = 1024**2
_MIN_SHARDS = 4
# The counting stage writes little data, so it needs fewer passes.
_MAX_COUNTING_PASSES = 2

_COUNTS_OF_COUNTS_SHARD = -1
# Counts 1 to 4 each have their own bucket; all larger counts share the last one.
_N_COUNT_BUCKETS = 5
_NO_SENDER = -1
_SENDER_PACK_SCHEMA = f"{PACK_SCHEMA}, sender long"
_SLICE_PACK_SCHEMA = f"{PACK_SCHEMA}, slice long"


class VocabularySlice(NamedTuple):
    """One of ``n_slices`` hash partitions of the vocabulary."""

    number: int
    n_slices: int

    def of_words(self, words: np.ndarray) -> np.ndarray:
        """Return the slice number for each word hash."""
        return (words.astype(np.uint16).astype(np.uint32) * self.n_slices >> 16).astype(
            np.uint16
        )


class SmoothingParams(NamedTuple):
    """The ``discounts`` per n-gram length from 1, and the vocabulary's size, total and discounted mass."""

    discounts: np.ndarray
    n_words: int
    total: int
    freed: float

    @property
    def unseen(self) -> float:
        """The probability of an unseen word."""
        return self.freed / self.total * (1 / (self.n_words + 1))

    def share(
        self, length: int, counts: np.ndarray, totals: np.ndarray | int
    ) -> np.ndarray:
        """Return the discounted relative frequency of each n-gram within its context."""
        return (counts - self.discounts[length - 1][np.minimum(counts, 3) - 1]) / totals


@dataclass(frozen=True)
class LanguageModel:
    """The materialized training ``texts`` and their corpus-wide statistics.

    ``occurrences`` is the total over all ``n_grams``. Each slice is counted in ``n_shards`` shards.
    """

    order: int
    texts: DataFrame
    vocabulary: DataFrame
    smoothing: SmoothingParams
    n_grams: int
    occurrences: int
    n_slices: int
    n_shards: int

    def unseen_weight(self) -> int | None:
        """Return the base weight of every token, or None if the training set was empty."""
        return (
            round(math.log(self.smoothing.unseen) / NATS_PER_UNIT)
            if self.n_grams
            else None
        )

    @cached_property
    def weights(self) -> DataFrame:
        """The full model as one table: the hash of each ``gram``, its ``weight`` and ``occurrences``.

        The weight of the empty n-gram is the log probability of an unseen word.
        """
        return _compute_all_weights(self.vocabulary, self)

    def slices(self, n_shards: int) -> Iterator[tuple[VocabularySlice, DataFrame]]:
        """Yield each slice with its packed n-grams, weights and occurrences, one row per shard.

        Each DataFrame is valid only until the next slice is requested. Every call recomputes them.
        """
        spark = self.texts.sparkSession
        folder = create_scratch_folder(spark)
        filesystem, _ = locate(spark, folder)
        for slice_number in range(self.n_slices):
            part = VocabularySlice(slice_number, self.n_slices)
            weights_path = f"{folder}/weights-{slice_number}"
            with scratch_scope():
                self._terms(part, n_shards).write.parquet(
                    f"{folder}/terms", "append", "slice"
                )
            terms = spark.read.schema(_SLICE_PACK_SCHEMA).parquet(f"{folder}/terms")
            map_groups(
                terms.where(F.col("slice") == slice_number),
                "shard",
                _compute_shard_weights,
                PACK_SCHEMA,
            ).write.parquet(weights_path)
            filesystem.delete(
                locate(spark, f"{folder}/terms/slice={slice_number}")[1], True
            )
            yield part, spark.read.schema(PACK_SCHEMA).parquet(weights_path)
            filesystem.delete(locate(spark, weights_path)[1], True)

    def _terms(self, part: VocabularySlice, n_shards: int) -> DataFrame:
        """Compute the slice's gains and log backoffs, each tagged with the slice that finalizes its weight."""
        settings = {"smoothing": self.smoothing, "part": part, "n_shards": n_shards}
        unigram_terms = map_rows(
            self.vocabulary,
            partial(_compute_unigram_terms, **settings),
            _SLICE_PACK_SCHEMA,
        )
        if self.order == 1:
            return unigram_terms
        occurrences = _pack_ngram_counts(self.texts, self.order, part, self.n_shards)
        counts = materialize(
            map_groups(occurrences, "shard", _count_shard, PACK_SCHEMA)
        )
        partial_counts = map_rows(
            counts,
            partial(_compute_partial_counts, n_shards=self.n_shards),
            _SENDER_PACK_SCHEMA,
        )
        word_counts = self.vocabulary.withColumn("sender", F.lit(_NO_SENDER))
        totals = materialize(
            map_groups(
                partial_counts.union(word_counts),
                "shard",
                _aggregate_partial_counts,
                _SENDER_PACK_SCHEMA,
            )
        )
        cogrouped = counts.groupBy("shard").cogroup(totals.groupBy("shard"))
        ngram_terms = cogrouped.applyInArrow(
            lambda left, right: _compute_ngram_terms(left, right, **settings),
            _SLICE_PACK_SCHEMA,
        )
        return ngram_terms.union(unigram_terms)


@in_small_batches
def train_language_model(
    trusted: DataFrame, order: int = 3, n_slices: int | None = None
) -> LanguageModel:
    """Train a model on all the given documents. Duplicate rows are counted each time they occur.

    ``n_slices`` trades extra passes over the texts for lower disk usage and does not affect the
    weights. By default it is at most 8.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    if n_slices is not None and n_slices < 1:
        raise ValueError("there must be at least one slice")
    with default_setting(
        trusted.sparkSession, "spark.sql.parquet.compression.codec", "zstd"
    ):
        texts = _select_texts(trusted)
    n_texts, n_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text") + 1)
    ).first()
    n_slices = n_slices or min(
        _MAX_SLICES, math.ceil((n_bytes or 1) / _TEXT_BYTES_PER_SLICE)
    )
    n_shards = max(
        _MIN_SHARDS, math.ceil((n_bytes or 0) / n_slices / _TEXT_BYTES_PER_SHARD)
    )

    corpus_counts = _compute_corpus_counts(texts, order, n_slices, n_shards)
    vocabulary = corpus_counts.where(F.col("shard") != _COUNTS_OF_COUNTS_SHARD)
    counts_of_counts = np.zeros((order, _N_COUNT_BUCKETS), np.int64)
    for row in corpus_counts.where(F.col("shard") == _COUNTS_OF_COUNTS_SHARD).collect():
        bucket_indices, bucket_sizes, *_ = unpack(row.records)
        counts_of_counts.flat[bucket_indices] = bucket_sizes
    total, n_tokens, *counts_of_counts[0] = _compute_vocabulary_totals(vocabulary)
    discount_table = np.array(
        [discounts(bucket_sizes[:4]) for bucket_sizes in counts_of_counts.tolist()]
    )
    discounted_mass = sum(
        discount_table[0] * [*counts_of_counts[0, :2], counts_of_counts[0, 2:].sum()]
    )
    smoothing = SmoothingParams(
        discount_table, int(counts_of_counts[0].sum()), total, discounted_mass
    )
    occurrences = order * n_tokens + (order - 1) * n_texts
    return LanguageModel(
        order,
        texts,
        vocabulary,
        smoothing,
        int(counts_of_counts.sum()),
        occurrences,
        n_slices,
        n_shards,
    )


class SliceNgrams:
    """The n-grams in a batch of texts whose weights are finalized by a given slice.

    Each n-gram ends in a word, an end token, or one of the last ``lead`` start tokens before a text.
    """

    def __init__(
        self, texts: pa.Array, order: int, part: VocabularySlice, lead: int = 0
    ):
        words = Words.of(texts)
        self._hashes, starts = words.spaced(
            words.hashes(), [_END] + [_START] * (order - 1)
        )
        self.n_tokens = words.counts + 1
        self._order = order
        self._number = part.number
        self._starts = starts - lead
        self._slices = part.of_words(self._hashes)
        self._is_end = np.ones(len(self._hashes), bool)
        self._is_end[starts[:, None] - np.arange(lead + 1, order)] = False
        self._is_end[0] = self._is_end[len(self._hashes) - order + 1 :] = False

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's text index, and the word hashes with one row per n-gram position."""
        key_slices = [
            np.roll(self._slices, offset)
            for offset in _slice_key_positions(length, self._order)
        ]
        end_positions = np.flatnonzero(
            (reduce(np.maximum, key_slices) == self._number) & self._is_end
        )
        ngrams_per_text = np.diff(
            end_positions.searchsorted(self._starts), append=len(end_positions)
        )
        words = self._hashes.take(end_positions + np.arange(1 - length, 1)[:, None])
        return np.repeat(np.arange(len(ngrams_per_text)), ngrams_per_text), words


def hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Hash each n-gram, given word hashes with one row per n-gram position."""
    return mix64(reduce(lambda acc, word: acc * GOLDEN_RATIO_64 + word, words))


def discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        count
        - (count + 1) * scale * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _slice_key_positions(length: int, order: int) -> list[int]:
    """Return the offsets, from an n-gram's end, of the words whose highest slice finalizes its weight.

    The last word's slice computes the backoff, and the preceding word's slice computes the gain.
    """
    if length == 1:
        return [0]
    return [1] if length == order else [0, 1]


@materialized
def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(text_or_empty().alias("text"))


def _pack_ngram_counts(
    texts: DataFrame, order: int, part: VocabularySlice, n_shards: int
) -> DataFrame:
    """Pack the slice's highest-order n-grams as words and a count, sharded by the last two words."""

    def count_and_partition(ngram_batches: list[np.ndarray]) -> pa.Table:
        words, codes = _deduplicate_ngrams(np.hstack(ngram_batches))
        shard_ids = hash_to_shard(hash_ngrams(words[-2:]), n_shards)
        return partition_records(
            to_records(*words, np.bincount(codes)), shard_ids, n_words=order
        )

    def extract_ngrams(chunk: pa.RecordBatch) -> np.ndarray:
        return SliceNgrams(chunk["text"], order, part).of_length(order)[1]

    return map_and_combine_chunks(
        texts, extract_ngrams, count_and_partition, PACK_SCHEMA, 2 * part.n_slices
    )


@materialized
def _compute_corpus_counts(
    texts: DataFrame, order: int, n_slices: int, n_shards: int
) -> DataFrame:
    """Return one pack of word counts per shard, plus one with the higher-order counts of counts."""

    def summarize_shard(shard: pa.Table) -> pa.Table:
        unigrams, *higher_levels = _build_ngram_levels(_merge_ngram_counts(shard))
        counts_of_counts = np.concatenate(
            [
                np.zeros(_N_COUNT_BUCKETS, np.int64),
                *[_counts_of_counts(level.counts) for level in higher_levels],
            ]
        )
        bucket_indices = np.arange(len(counts_of_counts))
        padding = np.zeros((3, len(unigrams.counts)), np.int64)
        word_counts = to_records(
            unigrams.words[0], unigrams.counts, unigrams.occurrences, *padding
        )
        counts_of_counts_row = pack_rows(
            [_COUNTS_OF_COUNTS_SHARD],
            [pack(to_records(bucket_indices, counts_of_counts))],
        )
        return pa.concat_tables(
            [
                partition_records(word_counts, hash_to_shard(word_counts[0], n_shards)),
                counts_of_counts_row,
            ]
        )

    def sum_by_key(shard: pa.Table) -> pa.Table:
        records = unpack_all(shard)
        keys, codes = np.unique(records[0], return_inverse=True)
        sums = to_records(keys, *[_sum_by_group(codes, field) for field in records[1:]])
        return pack_rows([shard["shard"][0].as_py()], [pack(sums)])

    n_passes = min(n_slices, _MAX_COUNTING_PASSES)
    summaries = []
    for pass_number in range(n_passes):
        occurrences = _pack_ngram_counts(
            texts,
            order,
            VocabularySlice(pass_number, n_passes),
            n_shards * n_slices // n_passes,
        )
        summaries.append(
            materialize(map_groups(occurrences, "shard", summarize_shard, PACK_SCHEMA))
        )
    return map_groups(
        reduce(DataFrame.union, summaries), "shard", sum_by_key, PACK_SCHEMA
    )


def _compute_vocabulary_totals(vocabulary: DataFrame) -> list[int]:
    """Return the total word count, the total occurrences, and the number of words per count bucket."""
    column_names = [f"sum{n}" for n in range(2 + _N_COUNT_BUCKETS)]

    def compute_shard_totals(row: dict) -> pa.Table:
        _, counts, occurrences, *_ = unpack(row["records"]).view(np.int64)
        return pa.table(
            [
                [n]
                for n in (counts.sum(), occurrences.sum(), *_counts_of_counts(counts))
            ],
            column_names,
        )

    shard_totals = map_rows(
        vocabulary,
        compute_shard_totals,
        ", ".join(f"{name} long" for name in column_names),
    )
    return [n or 0 for n in shard_totals.agg(*map(F.sum, column_names)).first()]


@in_small_batches
@materialized
def _compute_all_weights(vocabulary: DataFrame, model: LanguageModel) -> DataFrame:
    def unpack_weights(row: dict) -> pa.Table:
        ngram_hashes, weights, occurrences = unpack(row["records"]).view(np.int64)
        weights = weights.view(float).astype(np.int32)
        return pa.table(
            {"gram": ngram_hashes, "weight": weights, "occurrences": occurrences}
        )

    schema = "gram long, weight int, occurrences long"
    _, n_tokens, *_ = _compute_vocabulary_totals(vocabulary)
    empty_ngram_rows = (
        [(_EMPTY_NGRAM_HASH, model.unseen_weight(), n_tokens)] if n_tokens else []
    )
    slice_weights = [
        materialize(map_rows(packs, unpack_weights, schema))
        for _, packs in model.slices(model.n_shards)
    ]
    return reduce(
        DataFrame.union,
        slice_weights,
        vocabulary.sparkSession.createDataFrame(empty_ngram_rows, schema),
    )


class _NgramLevel(NamedTuple):
    """A shard's distinct n-grams of one length, with the index of each ``suffix`` in the level below."""

    words: np.ndarray
    counts: np.ndarray
    occurrences: np.ndarray
    suffix: np.ndarray | None


def _build_ngram_levels(records: np.ndarray) -> list[_NgramLevel]:
    """Group a shard's n-grams by length, unigrams first. Only unigrams can also occur in other shards.

    Lower orders use continuation counts: the number of distinct words that precede the n-gram.
    """
    words = records[:-1]
    counts = records[-1].view(np.int64)
    levels, occurrences = [], counts
    while len(words) > 1:
        suffixes, suffix_indices = _deduplicate_ngrams(words[1:])
        levels.append(_NgramLevel(words, counts, occurrences, suffix_indices))
        words = suffixes
        counts = np.bincount(suffix_indices)
        occurrences = _sum_by_group(suffix_indices, occurrences)
    return [_NgramLevel(words, counts, occurrences, None), *reversed(levels)]


def _deduplicate_ngrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the index of each input n-gram among them."""
    codes, hashes = pd.factorize(hash_ngrams(words))
    representative_indices = np.empty(len(hashes), np.int64)
    representative_indices[codes] = np.arange(len(codes))
    return words.take(representative_indices, axis=1), codes


def _sum_by_group(codes: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return np.bincount(codes, values, size).astype(np.int64)


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.minimum(counts, _N_COUNT_BUCKETS) - 1, minlength=_N_COUNT_BUCKETS
    )


def _merge_ngram_counts(shard: pa.Table) -> np.ndarray:
    records = unpack_all(shard)
    words, codes = _deduplicate_ngrams(records[:-1])
    return to_records(*words, _sum_by_group(codes, records[-1]))


def _count_shard(shard: pa.Table) -> pa.Table:
    records = _merge_ngram_counts(shard)
    # Sort by the second-to-last word for better compression.
    records = records.take(np.argsort(records[-3]), axis=1)
    return pack_rows(
        [shard["shard"][0].as_py()], [pack(records, n_words=len(records) - 1)]
    )


def _get_shared_keys(levels: list[_NgramLevel]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted word and context keys a shard needs totals for, and each level's key indices."""
    level_keys = [
        levels[0].words[0],
        *[hash_ngrams(level.words[:-1]) for level in levels[1:]],
    ]
    keys, key_indices = np.unique(np.concatenate(level_keys), return_inverse=True)
    return keys, np.split(
        key_indices, lengths_to_offsets([len(hashes) for hashes in level_keys])[1:-1]
    )


def _compute_partial_counts(row: dict, n_shards: int) -> pa.Table:
    """Pre-aggregate a shard by context: total count, occurrences, and n-grams with counts 1, 2 and 3+.

    Unigram keys are emitted with zeros because the vocabulary already holds their global counts.
    """
    levels = _build_ngram_levels(unpack(row["records"]))
    keys, key_indices = _get_shared_keys(levels)
    context_indices = np.concatenate(key_indices[1:])
    counts, occurrences = np.hstack(
        [(level.counts, level.occurrences) for level in levels[1:]]
    )
    fields = (counts, occurrences, counts == 1, counts == 2, counts > 2)
    partial_counts = to_records(
        keys, *[_sum_by_group(context_indices, field, len(keys)) for field in fields]
    )
    return partition_records(
        partial_counts, hash_to_shard(keys, n_shards), sender=row["shard"]
    )


def _aggregate_partial_counts(shard: pa.Table) -> pa.Table:
    """Sum partial counts by key and route the totals back to each sender, flagging each key's first."""
    shard = shard.sort_by("sender")
    counts = [unpack(packed.as_py()) for packed in shard["records"]]
    offsets, counts = lengths_to_offsets(
        [records.shape[1] for records in counts]
    ), np.hstack(counts)
    codes, _ = pd.factorize(counts[0])
    counts[0] = np.diff(np.maximum.accumulate(codes), prepend=-1)
    for field in counts[1:]:
        field[:] = _sum_by_group(codes, field)[codes]
    senders = shard["sender"].to_numpy()
    sender_indices = np.flatnonzero(senders != _NO_SENDER)
    packed_totals = [
        pack(counts[:, offsets[i] : offsets[i + 1]]) for i in sender_indices
    ]
    return pack_rows(
        senders[sender_indices], packed_totals, sender=shard["shard"][0].as_py()
    )


def _compute_unigram_terms(
    row: dict, smoothing: SmoothingParams, part: VocabularySlice, n_shards: int
) -> pa.Table:
    """Compute the log probability gain of each word in the slice over an unseen word."""
    word_counts = unpack(row["records"])
    words, counts, occurrences = word_counts[
        :3, part.of_words(word_counts[0]) == part.number
    ]
    probability = smoothing.share(1, counts, smoothing.total) + smoothing.unseen
    gains = np.log(probability / smoothing.unseen)
    return _partition_terms(
        words[None], gains, occurrences, len(smoothing.discounts), part, n_shards
    )


def _compute_ngram_terms(
    shard: pa.Table,
    packed_totals: pa.Table,
    smoothing: SmoothingParams,
    part: VocabularySlice,
    n_shards: int,
) -> pa.Table:
    """Compute a shard's n-gram gains, and the log backoffs of contexts for which it is the first sender."""
    levels = _build_ngram_levels(unpack_all(shard))
    _, key_indices = _get_shared_keys(levels)
    is_first, totals, occurrences, *counts_of_counts = unpack_all(
        packed_totals.sort_by("sender")
    ).view(np.int64)
    partition_terms = partial(
        _partition_terms, order=len(levels), part=part, n_shards=n_shards
    )
    terms = []
    probability = (
        smoothing.share(1, totals[key_indices[0]], smoothing.total) + smoothing.unseen
    )
    for level, context_indices in zip(levels[1:], key_indices[1:]):
        length = len(level.words)
        discounted_mass = sum(
            discount * bucket[context_indices]
            for discount, bucket in zip(
                smoothing.discounts[length - 1], counts_of_counts
            )
        )
        backoff = discounted_mass / totals[context_indices]
        backoff_probability = backoff * probability[level.suffix]
        probability = (
            smoothing.share(length, level.counts, totals[context_indices])
            + backoff_probability
        )
        terms.append(
            partition_terms(
                level.words,
                np.log(probability / backoff_probability),
                level.occurrences,
            )
        )

        representative_indices = np.full(len(totals), -1)
        representative_indices[context_indices] = np.arange(len(context_indices))
        owned_indices = representative_indices[
            (representative_indices >= 0) & (is_first == 1)
        ]
        terms.append(
            partition_terms(
                level.words[:-1, owned_indices],
                np.log(backoff[owned_indices]),
                occurrences[context_indices[owned_indices]],
            )
        )
    return pa.concat_tables(terms)


def _partition_terms(
    words: np.ndarray,
    nats: np.ndarray,
    occurrences: np.ndarray,
    order: int,
    part: VocabularySlice,
    n_shards: int,
) -> pa.Table:
    # Highest-order n-grams have only this term, so it can be rounded early to save space.
    units = (
        np.rint(nats / NATS_PER_UNIT) if len(words) == order else nats / NATS_PER_UNIT
    )
    terms = to_records(hash_ngrams(words), units, occurrences)
    key_slices = [
        part.of_words(words[-1 - offset])
        for offset in _slice_key_positions(len(words), order)
    ]
    sort_order = np.argsort(terms[0])
    target_slices = reduce(np.maximum, key_slices)[sort_order]
    tables = []
    for slice_number in range(part.number, part.n_slices):
        slice_terms = terms.take(sort_order[target_slices == slice_number], axis=1)
        tables.append(
            partition_records(
                slice_terms, hash_to_shard(slice_terms[0], n_shards), slice=slice_number
            )
        )
    return pa.concat_tables(tables)


def _compute_shard_weights(shard: pa.Table) -> pa.Table:
    hashes, units, occurrences = unpack_all(shard)
    unique_hashes, codes = np.unique(hashes, return_inverse=True)
    max_occurrences = np.zeros(len(unique_hashes), np.uint64)
    np.maximum.at(max_occurrences, codes, occurrences)
    weights = to_records(
        unique_hashes, np.rint(np.bincount(codes, units.view(float))), max_occurrences
    )
    return pack_rows([shard["shard"][0].as_py()], [pack(weights)])
