"""Readers for the document tables, and column expressions for their text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ambulytics.functions.columns import ColumnLike

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark table: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def text_or_empty(text: ColumnLike = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnLike = "text") -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per array element."""
    return F.transform(F.array(value), func)[0]


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def row_key(docs: DataFrame) -> Column:
    """Build a non-null join key that two rows share only if they match in every column.

    The key is cast to the type it would have after being written and read back. Otherwise a join with
    a materialized key would add a cast and reshuffle rows that are already partitioned by it.
    """
    string_columns = [column.cast("string") for column in quoted_columns(docs)]
    stored_type = (
        StructType()
        .add("doc_id", docs.schema["doc_id"].dataType)
        .add("content", "long")
    )
    return F.struct(
        "doc_id", F.xxhash64(*string_columns, *map(F.isnull, string_columns))
    ).cast(stored_type)


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct next to its ``key`` to avoid column name collisions in joins."""
    return docs.select(
        row_key(docs).alias("key"), F.struct(*quoted_columns(docs)).alias("row")
    )


def restore_rows_with_text(keyed_rows: DataFrame, text: Column) -> DataFrame:
    """Reverse ``to_keyed_rows`` with new text, updating ``n_chars`` (if present) where it changed."""
    rows = keyed_rows.select("row", text.alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return rows.select(row.alias("row")).select("row.*")
