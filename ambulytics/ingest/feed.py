"""Parse, validate and clean the lines of the daily appointment files.

``feed`` DataFrames have one row per raw line, with columns ``file_name``, ``drop_date``,
``line_no`` and ``line_text``. They are read from a drop folder or its archive in the warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ambulytics.functions.columns import all_not_null, sum_where
from ambulytics.functions.text import (
    FLOAT_ARTIFACT,
    parse_null_literal,
    strip_float_artifact,
)
from ambulytics.sources.delimited import FileLayout, parse_lines
from ambulytics.sources.releases import publish_table
from ambulytics.sources.schemas import LANDING_SCHEMA
from ambulytics.sources.warehouse import read_table

FILE = ("drop_date", "file_name")
LINE_ORDER = (*FILE, "line_no")
TEXT_COLUMNS = tuple(
    field.name for field in LANDING_SCHEMA if field.dataType == StringType()
)
# ID columns that the upstream export formats as floats.
FLOAT_ID_COLUMNS = ("benefit_plan_id", "payor_id")
MAX_BAD_LINES = 10

APPOINTMENT_FILE_LAYOUT = FileLayout(
    LANDING_SCHEMA,
    required=["csn"],
    max_lengths={**dict.fromkeys(TEXT_COLUMNS, 200), "cancel_reason_cmt": 500},
)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse and validate all non-header lines, keeping ``line_text`` only for malformed ones."""
    parsed = parse_lines(feed.filter(F.col("line_no") != 1), APPOINTMENT_FILE_LAYOUT)
    utf8_text = F.make_valid_utf8("line_text")
    return parsed.withColumn("line_text", F.when(all_not_null("reason"), utf8_text))


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines with their file position and uncleaned landing table columns."""
    return parsed.filter(F.isnull("reason")).select(*LINE_ORDER, *LANDING_SCHEMA.names)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with the error details needed to correct them upstream."""
    return parsed.filter(all_not_null("reason")).select(
        "file_name", "line_no", "reason", "column_name", "field_count", "line_text"
    )


def validate_files(
    feed: DataFrame, parsed: DataFrame, max_bad_lines: int = MAX_BAD_LINES
) -> DataFrame:
    """Return one result per file, rejecting it for too many bad lines or duplicate encounters."""
    is_valid = F.isnull("reason")
    per_encounter = parsed.groupBy(
        *FILE, F.when(is_valid, F.col("csn")).alias("csn")
    ).count()
    counts = per_encounter.groupBy(*FILE).agg(
        F.sum("count").alias("data_lines"),
        sum_where(F.isnull("csn"), "count").alias("bad_lines"),
        F.count_if(all_not_null("csn") & (F.col("count") > 1)).alias("repeated_csns"),
    )
    is_accepted = (F.col("bad_lines") <= max_bad_lines) & (F.col("repeated_csns") == 0)
    files = feed.select(*FILE).distinct()
    return (
        files.join(counts, list(FILE), "left")
        .fillna(0)
        .withColumn("accepted", is_accepted)
    )


def clean(df: DataFrame, passes: Column | int = 1) -> DataFrame:
    """Strip float artifacts from IDs, then convert ``NULL`` strings to null in all text columns.

    Keep this as a single projection. The lambda in ``strip_float_artifact`` makes Spark split the
    generated code into many small methods. On their own, the other columns generate one method
    that is too large for the JVM to compile.
    """
    stripped = {name: strip_float_artifact(name, passes) for name in FLOAT_ID_COLUMNS}
    text_columns = [name for name in df.columns if name in TEXT_COLUMNS]
    return df.withColumns(
        {name: parse_null_literal(stripped.get(name, name)) for name in text_columns}
    )


def needs_more_cleaning() -> Column:
    """Check whether another ``clean`` pass would change an already cleaned row (see ``passes``)."""
    return F.concat_ws("|", *FLOAT_ID_COLUMNS).contains(FLOAT_ARTIFACT)


def get_cleaned_feed_rows(
    feed: DataFrame, columns: Sequence[str] = tuple(LANDING_SCHEMA.names)
) -> DataFrame:
    """Return cleaned, valid rows that have an encounter ID, including those in rejected files."""
    valid_lines = filter_valid_lines(parse_feed(feed)).select(*LINE_ORDER, *columns)
    return clean(valid_lines).filter(all_not_null("csn"))


def run_feed_file_validation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Validate each archived file against the declared layout and report if it can be loaded."""
    feed = read_table(spark, warehouse, "appointment_feed")
    return validate_files(feed, parse_feed(feed))


def run_feed_line_quarantine(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Quarantine every malformed line with its file position and rejection reason."""
    feed = read_table(spark, warehouse, "appointment_feed")
    return publish_table("quarantine", bad_lines(parse_feed(feed)), output)
