"""Classify document quality by perplexity under a language model trained on trusted text.

Perplexities are not comparable across languages, since the model fits some better than others. Each
language therefore gets its own threshold, derived from the quantiles of its own documents.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.llm.documents import WORD_PATTERN, row_key, text_or_empty
from ambulytics.llm.kneser_ney import train_language_model
from ambulytics.llm.perplexity import score_documents
from ambulytics.llm.thresholds import blend_quantiles
from ambulytics.operators.key_filters import might_be_in
from ambulytics.operators.skew import skew_join
from ambulytics.sources.scratch import materialize

_MIN_SPREAD = 0.1


@dataclass(frozen=True)
class TrainingSample:
    """Training sample size: a ``share`` of the trusted documents, clamped to a minimum and maximum.

    Useful for trial runs and for holding out trusted documents to evaluate the model.
    """

    share: float = 0.05
    min_documents: int = 1_000
    max_documents: int = 1_000_000

    def of(self, trusted_ids: DataFrame) -> DataFrame:
        """Return a deterministic sample of the trusted ids."""
        ids = materialize(trusted_ids.select("doc_id").dropna().distinct())
        sample_size = min(
            self.max_documents, max(self.min_documents, int(self.share * ids.count()))
        )
        return materialize(
            ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
        )


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids that are labelled high quality and have no low-quality or toxic label."""
    return (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
        .select("doc_id")
    )


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    sample: TrainingSample | None = None,
    reach: float = 7.0,
) -> DataFrame:
    """Return each document's ``perplexity``, its language's ``max_perplexity``, ``band`` and ``kept``.

    The model is trained on the texts of all ``trusted_ids`` unless a ``sample`` is given.

    The ``head``, ``middle`` and ``tail`` bands are split at the quartiles. On a log scale, the threshold
    is the median plus ``reach`` times the distance to the nearer quartile, because low-quality text
    inflates the upper quartile and near-duplicates of training texts deflate the lower one. A language
    with only clean text therefore loses no documents. Quantiles are computed over distinct texts and
    exclude training texts, whose perplexity is biased low.

    Each language's quartiles are blended with the corpus quartiles, which get more weight the fewer texts
    the language has. A document without words has a null perplexity and is rejected. If there is no
    threshold, because nothing is trusted or every text was used for training, all other documents are
    kept. A null language is its own group, the threshold is inclusive, and duplicate rows each get a result.
    """
    training_ids = (
        sample.of(trusted_ids)
        if sample
        else materialize(trusted_ids.select("doc_id").dropna().distinct())
    )
    training_flags = training_ids.withColumn("trained_on", F.lit(True))
    has_words = text_or_empty().rlike(WORD_PATTERN)
    training_texts = _filter_texts_by_id(docs, training_ids).filter(has_words)
    model = train_language_model(training_texts.select("text").distinct(), order)

    doc_metadata = docs.select(
        row_key(docs).alias("key"),
        "doc_id",
        F.struct("lang").alias("language"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        has_words.alias("has_words"),
    )
    score = F.col("log_perplexity")
    scored = materialize(
        doc_metadata.join(training_flags, "doc_id", "left")
        .fillna({"trained_on": False})
        .join(score_documents(docs, model), "key")
        .withColumn("log_perplexity", F.when(F.col("has_words"), score))
    )
    quartiles = materialize(_compute_language_quartiles(scored))
    lower, median, upper = [F.col("quartiles")[i] for i in range(3)]
    spread = F.least(median - lower, upper - median)
    threshold = median + reach * F.greatest(spread, F.lit(_MIN_SPREAD))
    band = (
        F.when(score < lower, "head")
        .when(score <= upper, "middle")
        .when(score > upper, "tail")
    )
    return skew_join(scored, quartiles, ["language"], "left").select(
        "doc_id",
        F.col("language.lang").alias("lang"),
        F.exp(score).alias("perplexity"),
        F.exp(threshold).alias("max_perplexity"),
        band.alias("band"),
        "trained_on",
        (F.col("has_words") & F.coalesce(score <= threshold, F.lit(True))).alias(
            "kept"
        ),
    )


def _filter_texts_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join texts to ``ids``, prefiltering to limit the shuffle even if ``ids`` cannot be broadcast."""
    texts = docs.select("doc_id", "text")
    # Ids of different types can match in the join but not in the Bloom filter.
    if ids.schema["doc_id"].dataType == texts.schema["doc_id"].dataType:
        texts = texts.filter(might_be_in(ids, "doc_id", ids.count()))
    return texts.join(ids, "doc_id", "left_semi")


def _compute_language_quartiles(scored: DataFrame) -> DataFrame:
    """Compute each language's ``quartiles``, blended with the corpus quartiles."""

    def compute_quartiles_by(*keys: str) -> DataFrame:
        # Null out training scores instead of filtering, so a language with only training texts keeps its row.
        held_out_score = F.when(~F.bool_or("trained_on"), F.min("log_perplexity"))
        quartiles = F.percentile_approx("score", [0.25, 0.5, 0.75])
        return (
            scored.groupBy(*keys, "text_hash")
            .agg(held_out_score.alias("score"))
            .groupBy(*keys)
            .agg(F.count("score").alias("n_texts"), quartiles.alias("quantiles"))
        )

    quartiles = blend_quantiles(F.struct("n_texts", "quantiles"), F.col("of_corpus"))
    language_stats = compute_quartiles_by("language").withColumn(
        "of_corpus", compute_quartiles_by().select("quantiles").scalar()
    )
    return language_stats.select("language", quartiles.alias("quartiles"))
