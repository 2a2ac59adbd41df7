"""Reports that run the operators on the tables in a folder with standard settings.

Long outputs are reported as SHA-256 digests, which is enough to audit a run or to compare two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.llm.bpe import round_trip
from ambulytics.llm.documents import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
    text_or_empty,
    split_words,
)
from ambulytics.llm.jaccard import near_duplicate_groups
from ambulytics.llm.mixing import mix_sources, build_cyclic_weights
from ambulytics.llm.neighbours import find_nearest_neighbours
from ambulytics.llm.quality_classifier import classify_quality, get_trusted_ids
from ambulytics.llm.quality_rules import evaluate_quality
from ambulytics.llm.resampling import draw_documents
from ambulytics.llm.sharding import assign_shards
from ambulytics.llm.substrings import cut_repeats, find_repeats
from ambulytics.llm.token_counts import count_tokens
from ambulytics.llm.tokenizer import get_tokenizer_path

ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
DRAW_SEED = 2024
QUERY_STRIDE = 20


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    encoded = round_trip(
        read_documents(spark, folder), get_tokenizer_path(ENCODING_TOKENIZER)
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words are removed as duplicates of earlier passages, with a digest of the rest."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return cut_repeats(docs, find_repeats(docs)).select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.concat_ws(" ", split_words("kept_text")), 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group, identified by the group's smallest id."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are used in a mix with the standard source weights."""
    docs = read_documents(spark, folder)
    return mix_sources(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        read_documents(spark, folder), get_tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def perplexity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's perplexity under a model trained on trusted text, and whether it is kept."""
    return classify_quality(
        read_documents(spark, folder), get_trusted_ids(read_labels(spark, folder))
    )


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's position in shards of equal row count, clustered by language, source and length.

    ``grown_shard`` is null because adding a shard shifts every range along the space-filling curve.
    """
    dimensions = {
        "lang": F.col("lang"),
        "source": F.col("source"),
        "n_chars": F.col("n_chars"),
    }
    strategy = "rows"
    return assign_shards(
        read_documents(spark, folder), SHARDS, dimensions, strategy
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit(strategy).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, whether it is kept, and which adaptive rules it fails."""
    return evaluate_quality(read_documents(spark, folder)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        "base_failed",
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's importance weight against the benchmark, and its rank if in the 10% sample."""
    sample_ranks = draw_documents(
        read_documents(spark, folder), read_benchmark(spark, folder), seed=DRAW_SEED
    )
    return sample_ranks.select("doc_id", "n_features", "weight", "score", "rank")


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the 20 nearest neighbours by inner product for every 20th vector id."""
    return find_nearest_neighbours(
        read_embeddings(spark, folder), F.col("vec_id") % QUERY_STRIDE == 0
    )
