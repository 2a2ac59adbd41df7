"""Sample documents that resemble a target dataset, using importance resampling (Xie et al., 2023).

The corpus and the target are each modelled as a bag of hashed n-grams. A document's weight is its
log-likelihood ratio between the target and corpus models. Adding Gumbel noise to the weights and taking
the top k samples without replacement, in proportion to that likelihood ratio.

Logs are stored as fixed-point integers (thousandths, floored), so sums are exact and order-independent.
Texts are never shuffled and are scanned twice: once to count buckets, and once to sum their log ratios.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambulytics.llm.arrays import lengths_to_offsets
from ambulytics.llm.documents import to_keyed_rows, row_key, text_or_empty
from ambulytics.llm.ngram_table import Ngrams, NgramTable
from ambulytics.llm.ordering import with_offsets
from ambulytics.llm.workers import in_small_batches, map_chunks, apply_chunked_udf

LOG_SCALE = 1000
MAX_BUCKETS = 2**22


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings: n-grams of 1 to ``max_words`` words are hashed into ``n_buckets``.

    Every occurrence is counted. See ``Ngrams.of`` for how text is split into words.
    """

    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 0 < self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need at least one word, and 1 to {MAX_BUCKETS} buckets"
            )


@in_small_batches
def bucket_counts(
    texts: DataFrame, features: FeatureConfig = FeatureConfig()
) -> np.ndarray:
    """Count the features in each hash bucket over all texts. Counts are additive across tables."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        table = NgramTable.of(
            Ngrams.of(batch["text"], features.max_words), features.n_buckets
        )
        counts = np.bincount(table.bucket, table.count).astype(np.int64)
        return pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_chunks(
        texts.select(text_or_empty().alias("text")),
        count_batch,
        "bucket long, count long",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def compute_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Compute per-bucket target-to-corpus log ratios from two ``bucket_counts``, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus, target)
    )
    ratios = (target + 1) * corpus_total / ((corpus + 1) * target_total)
    return np.array(
        [math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def add_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the features' ``log_ratios``.

    All three are 0 for a null text or a text without words.
    """
    if len(log_ratios) != features.n_buckets:
        raise ValueError("there must be one gain for each bucket")
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(batch: pa.RecordBatch) -> pa.StructArray:
        ngrams = Ngrams.of(batch["text"], features.max_words)
        table = NgramTable.of(ngrams, features.n_buckets)
        text_offsets = np.searchsorted(ngrams.text, np.arange(batch.num_rows + 1))
        is_new_word = np.diff(ngrams.starts, prepend=-1) > 0
        ngram_weights = broadcast_ratios.value[table.bucket[table.slot]]
        prefix_sums = (
            lengths_to_offsets(is_new_word)[text_offsets],
            text_offsets,
            lengths_to_offsets(ngram_weights)[text_offsets],
        )
        return pa.StructArray.from_arrays(list(map(np.diff, prefix_sums)), names)

    names = ["n_words", "n_features", "weight"]
    fields = ", ".join(f"{name}: long" for name in names)
    result = apply_chunked_udf(
        docs.sparkSession, compute_weights, f"struct<{fields}>", text=text_or_empty()
    )
    return docs.withColumns({name: result[name] for name in names})


@in_small_batches
def draw_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Return each row's ``n_words``, ``n_features``, ``weight``, noisy ``score`` and, if sampled, ``rank``.

    ``target`` only needs a ``text`` column. Of the rows with at least ``min_words`` words, ``percent``
    are sampled, rounded down. Ranks start at 1 in descending score order, with ties broken by ascending
    id, nulls last. The noise depends only on the seed and the id, so reruns are deterministic; a null id
    is hashed as an empty string. Duplicate rows are counted and ranked separately. An empty target gives
    a uniform distribution over buckets, and an empty corpus returns no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the share to draw must be a percentage")
    log_ratios = compute_log_ratios(
        bucket_counts(docs, features), bucket_counts(target, features)
    )
    keyed_docs = docs.select(row_key(docs).alias("key"), "doc_id", "text")
    score = F.col("weight") + _gumbel_noise(seed)
    scored = (
        add_importance_weights(keyed_docs, log_ratios, features)
        .drop("text")
        .withColumns(
            {
                "score": score,
                "eligible": F.col("n_words") >= min_words,
                "turn": F.struct(
                    (-score).alias("score"), F.isnull("doc_id").alias("nameless"), "key"
                ),
                "one": F.lit(1),
            }
        )
    )
    is_sampled = F.col("eligible") & F.expr(f"offset < total * {percent:d} div 100")
    return with_offsets(scored, ["eligible"], ["turn"], "one").select(
        *["doc_id", "n_words", "n_features", "weight", "score"],
        F.when(is_sampled, F.col("offset") + 1).alias("rank"),
        "key",
    )


def filter_drawn_documents(docs: DataFrame, sample_ranks: DataFrame) -> DataFrame:
    """Return the rows sampled by ``draw_documents``, unchanged."""
    sampled_keys = sample_ranks.filter(F.isnotnull("rank")).select("key")
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(sampled_keys, "key")
        .select("row.*")
    )


def _gumbel_noise(seed: int) -> Column:
    hash_input = F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    uniform = (
        F.conv(F.left(F.sha2(hash_input, 256), F.lit(8)), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    return F.floor(-LOG_SCALE * F.ln(-F.ln(uniform)))
