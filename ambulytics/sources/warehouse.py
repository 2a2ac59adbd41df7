"""Read tables from a warehouse: a folder with one Parquet file or folder, ``<name>.parquet``, per table.

A table's folder may be partitioned by any of its columns, in the layout of Spark's ``partitionBy``.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.sources.filesystem import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    escape_glob,
    exists,
    is_folder,
    list_matching_names,
)
from ambulytics.sources.releases import Release, Releases
from ambulytics.sources.schemas import TABLE_SCHEMAS

BATCH_BYTES_SETTING = "spark.ambulytics.streamBatchBytes"
DEFAULT_BATCH_BYTES = 256 * 1024**3

# Output subfolders where load jobs publish newer versions of these tables.
ZONE_BY_TABLE = {"appointment_raw": "landing", "appointment": "reporting"}


def has_extract(spark: SparkSession, warehouse: str, name: str) -> bool:
    """Return whether the warehouse contains an extract of the table."""
    return exists(spark, f"{warehouse}/{name}.parquet")


def read_extract(
    spark: SparkSession, warehouse: str, name: str, files: Iterable[str] | None = None
) -> DataFrame:
    """Read a table's source extract, or only the given ``files`` (see ``extract_files``)."""
    extract_path = f"{warehouse}/{name}.parquet"
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    paths = [extract_path] if files is None else map(escape_glob, files)
    return _select_in_schema_order(
        reader.options(**_get_base_path_option(spark, extract_path)).parquet(*paths),
        name,
    )


def extract_files(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """List the ``path``, length and modification time of an extract's files without opening them."""
    files_df = spark.read.load(
        f"{warehouse}/{name}.parquet", "binaryFile", recursiveFileLookup=True
    )
    return files_df.drop("content")


def resolve_table_paths(spark: SparkSession, warehouse: str, name: str) -> list[str]:
    """Return a table's paths in the latest published release, falling back to its extract."""
    release = _find_release_with_table(spark, warehouse, name)
    return release.folders(name) if release else [f"{warehouse}/{name}.parquet"]


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a table with its declared schema. See ``resolve_table_paths``."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        *resolve_table_paths(spark, warehouse, name)
    )
    return _select_in_schema_order(df, name)


def read_recent_appointments(
    spark: SparkSession, warehouse: str, years: int
) -> DataFrame:
    """Read the appointments of at least the latest fiscal year and the ``years`` years before it.

    If the table is partitioned by fiscal year, as the nightly job's output is and an extract may be,
    the years are taken from the partition names and all other partitions are pruned. Otherwise all
    rows are returned, since finding the latest year would require an extra scan.
    """
    name = "appointment"
    fiscal_year = F.col("fiscal_year")
    if release := _find_release_with_table(spark, warehouse, name):
        partition_years = _parse_numeric_suffixes(release.parts[name])
        return release.read(
            name,
            [
                str(year)
                for year in partition_years
                if year >= partition_years[0] - years
            ],
        )
    df = read_table(spark, warehouse, name)
    # Extract partitions can be empty, unlike release partitions.
    for latest in _parse_numeric_suffixes(
        list_matching_names(spark, f"{warehouse}/{name}.parquet", "fiscal_year=*")
    ):
        if not df.filter(fiscal_year == latest).isEmpty():
            return df.filter(fiscal_year >= latest - years)
    return df


def read_tables(spark: SparkSession, warehouse: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, warehouse, name) for name in names]


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the batch size, in bytes, used when a stream or load processes a backlog."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def stream_table(
    spark: SparkSession, warehouse: str, name: str, split_backlog: bool = True
) -> DataFrame:
    """Read an extract as a file stream: existing files first, then new ones as they arrive.

    A large backlog is split into size-limited micro-batches, with no guarantee of row order. If
    ``split_backlog`` is false, each micro-batch contains all pending files.

    Rows loaded from the daily files are not included. They overwrite earlier rows, which an
    append-only stream cannot represent; only batch reports and the feed's own streams see them.
    """
    if not has_extract(spark, warehouse, name):
        raise FileNotFoundError(f"{warehouse} has no table {name}")
    base_path_option = _get_base_path_option(spark, f"{warehouse}/{name}.parquet")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **NO_FILE_AGE_LIMIT_OPTIONS, **base_path_option
    )
    if split_backlog:
        reader = reader.option("maxBytesPerTrigger", get_batch_bytes(spark))
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return _select_in_schema_order(
        reader.parquet(f"{warehouse}/{{{name}}}.parquet"), name
    )


def register_temp_view(name: str, report_df: DataFrame) -> DataFrame:
    """Register a report as a temporary view and return a DataFrame that reads from the view."""
    report_df.createOrReplaceTempView(name)
    return report_df.sparkSession.table(name)


def _find_release_with_table(
    spark: SparkSession, warehouse: str, name: str
) -> Release | None:
    if name not in ZONE_BY_TABLE:
        return None
    release = Releases.open(spark, warehouse, ZONE_BY_TABLE[name]).current()
    return release if release.holds(name) else None


def _get_base_path_option(spark: SparkSession, extract_path: str) -> dict[str, str]:
    """Return the ``basePath`` option, without which individually read files have null partition columns."""
    return {"basePath": extract_path} if is_folder(spark, extract_path) else {}


def _select_in_schema_order(df: DataFrame, name: str) -> DataFrame:
    """Restore the declared column order, since Spark puts partition columns last."""
    return (
        df
        if df.columns == TABLE_SCHEMAS[name].names
        else df.select(TABLE_SCHEMAS[name].names)
    )


def _parse_numeric_suffixes(names: Iterable[str]) -> list[int]:
    """Return the integer suffixes of the names that have one, in descending order."""
    return sorted(
        (int(suffix) for name in names for suffix in re.findall("-?[0-9]+$", name)),
        reverse=True,
    )
