"""Convert raw documents to token IDs for training: filter, deduplicate, mask secrets, mix and encode.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns,
including extra columns of any name. Every stage processes texts without truncation, treats a null ID,
language or source as a distinct value, and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.llm.bpe import encode
from ambulytics.llm.documents import read_documents
from ambulytics.llm.jaccard import drop_near_duplicates
from ambulytics.llm.mixing import mix_sources, build_cyclic_weights
from ambulytics.llm.quality_rules import drop_low_quality
from ambulytics.llm.queries import ENCODING_TOKENIZER, SOURCE_WEIGHTS
from ambulytics.llm.secret_scan import find_secrets, mask_secrets
from ambulytics.llm.tokenizer import get_tokenizer_path
from ambulytics.session import build_session
from ambulytics.sources.scratch import materialized

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty texts.

    A text exactly at a threshold is kept, and duplicate rows get the same result. Long texts are
    evaluated in full, and extra columns pass through regardless of name.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of exact and near duplicates.

    Null and empty texts match no other text, so each distinct row containing one is kept once. Long
    texts are compared in full, and extra columns pass through regardless of name.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a mask that distinguishes widely copied examples from other secrets.

    Each secret's owners are also counted in the original corpus, which still contains the duplicates.
    Every row is kept, including duplicates, and null texts stay null. Long texts are scanned in full,
    and extra columns pass through regardless of name.
    """
    return mask_secrets(docs, find_secrets(docs, corpus=read_documents(spark, sf_dir)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, trim or drop documents so that each source reaches its target word count.

    Each output row is one contiguous passage, so a long text may produce several. Null and empty texts
    produce none, duplicate rows are sampled independently, and extra columns pass through regardless
    of name.
    """
    return mix_sources(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix, including duplicates, as token IDs.

    Null and empty texts produce no tokens, and long texts are never truncated. Extra columns are dropped.
    """
    encoded_df = encode(docs, get_tokenizer_path(ENCODING_TOKENIZER))
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("secrets", hide_secrets),
    ("source_mix", mix),
    ("encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = _run_stage(docs, stage, sf_dir)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a folder's documents into token ids, and write them as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(arguments)
    run(build_session(), args.folder).write.parquet(args.output)


@materialized
def _run_stage(docs: DataFrame, stage: Stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    main()
