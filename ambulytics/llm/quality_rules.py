"""Rule-based quality filtering, with thresholds that adapt to each language and source.

Typical values vary: German has longer words than English, and code has more symbols than news. Each
signal is therefore summarized in a quantile sketch per language and source, and a document fails a
rule when it lies far outside its group's interquartile range (IQR). Unlike a percentile cutoff, IQR
fences reject nothing from a uniformly clean source.

No adaptive rule has a fixed cutoff. A group's quartiles are blended with its language's quartiles, and
those with the corpus quartiles, weighted by text count. Small groups shrink toward their parent group,
so no rule changes abruptly at a particular row count.

Only Spark built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambulytics.llm.documents import (
    WORD_PATTERN,
    quoted_columns,
    evaluate_once,
    text_or_empty,
    split_words,
)
from ambulytics.llm.thresholds import blend_quantiles
from ambulytics.operators.skew import skew_join
from ambulytics.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
FENCE_MULTIPLIER = 7.0

_SYMBOLS = "#*$%&|<>"
# A sketch is exact up to this many values, and retains at most about three times as many.
_SKETCH_SIZE = 8192


@dataclass(frozen=True)
class QualityRule:
    """Rule that the rate ``count`` / ``per`` must not be unusually high within a document's group.

    Rates from short documents are noisy, so the more lenient confidence bound is used both to fit the
    fences and to check a document. This leaves a margin even when most documents have a zero count,
    and the margin is wider for shorter documents. A ``two_sided`` rule also rejects unusually low rates.
    """

    name: str
    count: str
    per: str
    two_sided: bool = False

    def signal(self, direction: int) -> Column:
        """Return the rate shifted two standard errors up (1) or down (-1); null if there are no words."""
        return F.try_divide(
            F.greatest(F.sqrt(self.count) + direction, F.lit(0)) ** 2, self.per
        )


RULES = (
    QualityRule("word_length", "word_chars", "n_words", two_sided=True),
    QualityRule("symbols", "n_symbols", "word_chars"),
    QualityRule("capitals", "n_capitals", "word_chars"),
    QualityRule("digits_and_marks", "n_digits_and_marks", "word_chars"),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines"),
    QualityRule("doubled_words", "n_doubled_words", "n_words"),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the per-document counts used by the rules. All counts are zero for a text without words.

    ``base_failed`` flags documents that are too short to evaluate or highly repetitive. ``row`` holds
    the original document. Materialize the result before filtering it: inside a filter, Spark would
    re-split the text once per word.
    """
    text, words = text_or_empty(), F.col("words")
    tokenized = docs.select(
        F.struct(*quoted_columns(docs)).alias("row"),
        "doc_id",
        "lang",
        "source",
        F.xxhash64(text).alias("text_hash"),
        split_words().alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        _count_matches(f"[{_SYMBOLS}]").alias("n_symbols"),
        _count_matches(r"\p{Lu}").alias("n_capitals"),
        _count_matches(rf"[^\p{{L}}\p{{M}}\s{_SYMBOLS}]").alias("n_digits_and_marks"),
    )
    doubled_words = F.filter(words, lambda word, i: word == F.get(words, i + 1))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(words),
        "n_doubled_words": F.size(doubled_words),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        tokenized.withColumns(
            {name: count.cast("long") for name, count in counts.items()}
        )
        .drop("words", "lines")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )


def sketch_signals(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Compute ``n_texts`` and a KLL sketch of each rule's signal per language and source.

    Texts that pass the base rules are deduplicated first, so duplicates cannot skew the distribution.
    Sketches can be persisted, and sketches from several crawls can be passed to ``fences`` together.
    """
    signals = [rule.signal(1).alias(rule.name) for rule in rules]
    return (
        metrics.filter(~F.col("base_failed"))
        .select("lang", "source", "text_hash", *signals)
        .distinct()
        .groupBy("lang", "source")
        .agg(
            F.count("*").alias("n_texts"),
            *[
                F.kll_sketch_agg_double(rule.name, _SKETCH_SIZE).alias(rule.name)
                for rule in rules
            ],
        )
    )


def fences(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Compute outlier ``fences``, ``reach`` IQRs beyond the quartiles, per language and source ``group``."""
    merged_sketches = [
        F.kll_merge_agg_double(rule.name, _SKETCH_SIZE).alias(rule.name)
        for rule in rules
    ]
    quartiles = F.array(
        *[
            F.kll_sketch_get_quantile_double(rule.name, F.lit(q))
            for rule in rules
            for q in (0.25, 0.75)
        ]
    )

    def aggregate_level(level: str, group_key: Column) -> DataFrame:
        return (
            sketches.groupBy(group_key.alias(level))
            .agg(F.sum("n_texts").alias("n_texts"), *merged_sketches)
            .select(
                level,
                F.struct("n_texts", quartiles.alias("quantiles")).alias(f"of_{level}"),
            )
        )

    def build_fence(rule_idx: int) -> Column:
        lower = F.col("quartiles")[2 * rule_idx]
        upper = F.col("quartiles")[2 * rule_idx + 1]
        margin = reach * (upper - lower)
        bounds = F.struct((lower - margin).alias("low"), (upper + margin).alias("high"))
        return bounds.alias(rules[rule_idx].name)

    corpus_quartiles = (
        aggregate_level("corpus", F.lit(True))
        .agg(F.first("of_corpus.quantiles"))
        .scalar()
    )
    language_quartiles = blend_quantiles(F.col("of_language"), F.col("of_corpus"))
    return (
        aggregate_level("group", F.struct("lang", "source"))
        .withColumn("language", F.struct(F.col("group.lang").alias("lang")))
        .join(
            aggregate_level("language", F.struct("lang")).withColumn(
                "of_corpus", corpus_quartiles
            ),
            "language",
        )
        .withColumn("quartiles", blend_quantiles(F.col("of_group"), language_quartiles))
        .select("group", F.struct(*map(build_fence, range(len(rules)))).alias("fences"))
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Return each document's metrics, its adaptive ``failed_rules`` and a ``kept`` flag.

    A document is kept if it passes the base rules and lies within all its group's fences (inclusive).
    Above 8,192 texts, sketch compaction is randomized and introduces a rank error of up to 0.04% in
    the quartiles. Results for documents that close to a fence can differ between runs.
    """
    return _apply_rules(
        materialize(compute_quality_metrics(docs).drop("row")), rules, reach
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` keeps, unchanged.

    Documents are materialized with their metrics, which avoids shuffling texts to join them to results.
    """
    return (
        _apply_rules(materialize(compute_quality_metrics(docs)), rules, reach)
        .filter("kept")
        .select("row.*")
    )


def _apply_rules(
    metrics: DataFrame, rules: Sequence[QualityRule], reach: float
) -> DataFrame:
    group_fences = materialize(
        fences(materialize(sketch_signals(metrics, rules)), rules, reach)
    )

    def name_if_failed(rule: QualityRule) -> Column:
        fence = F.col("fences")[rule.name]
        is_low = F.lit(rule.two_sided) & (rule.signal(1) < fence["low"])
        return F.when(is_low | (rule.signal(-1) > fence["high"]), rule.name)

    keyed_metrics = metrics.withColumn("group", F.struct("lang", "source"))
    return (
        skew_join(keyed_metrics, group_fences, ["group"], "left")
        .withColumn(
            "failed_rules", F.array_compact(F.array(*map(name_if_failed, rules)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("group", "fences", "text_hash")
    )


def _count_matches(pattern: str) -> Column:
    return F.regexp_count(text_or_empty(), F.lit(pattern)).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs at least twice in the text.

    Most texts have no repeated windows, which a cheap hash check confirms. Window strings are built
    and sorted only for the remaining texts.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        ),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(F.sort_array(windows), _find_repeat_starts),
                _count_covered_words,
            )
        )
    )


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        prev_window = F.get(ordered, i - 1)
        next_window = F.get(ordered, i + 1)
        return (window["text"] == prev_window["text"]) | (
            window["text"] == next_window["text"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda total, count: total + count)
