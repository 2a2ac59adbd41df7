"""Read delivered text files as numbered lines.

A delivery is stored at ``<drop folder>/<yyyy-MM-dd>/<file name>``, under its arrival date. It is
a single text file or, for a large extract, a folder of part files ordered by name. Senders must
move a delivery into place atomically, or keep it hidden (with a leading dot) until it is complete.
"""

import json
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import accumulate, islice, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.functions.windows import running_sum
from ambulytics.sources.filesystem import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    get_modification_times,
    escape_glob,
    get_size_bytes,
    list_names,
    write_bytes,
)
from ambulytics.sources.scratch import materialize, create_scratch_folder
from ambulytics.sources.warehouse import get_batch_bytes

BATCH_FILES_SETTING = "spark.ambulytics.loadBatchFiles"
DEFAULT_BATCH_FILES = 256

_PAGE_ROWS = 100_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DELIVERY_PATH_PATTERN = f".*/({_DATE_PATTERN})/([^/]+)(?:/[^/]+)?$"
# Split on line feeds only, so a carriage return inside a field does not end the line.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


class Delivery(NamedTuple):
    """A delivered file. Deliveries sort in processing order."""

    drop_date: date
    file_name: str

    @property
    def path(self) -> str:
        """Path relative to the drop folder."""
        return f"{self.drop_date}/{self.file_name}"


def list_drop_dates(spark: SparkSession, drop_folder: str) -> dict[date, int]:
    """Map each drop date to its folder's modification time, ignoring non-date names."""
    mtimes = get_modification_times(spark, drop_folder)
    return {
        date.fromisoformat(name): mtimes[name] for name in filter(_is_iso_date, mtimes)
    }


def list_deliveries(
    spark: SparkSession, drop_folder: str, days: Iterable[date] | None = None
) -> Iterator[Delivery]:
    """Yield the deliveries for ``days`` (default: all), oldest first, listing one day at a time."""
    for day in sorted(list_drop_dates(spark, drop_folder) if days is None else days):
        for name in list_names(spark, f"{drop_folder}/{day}"):
            yield Delivery(day, name)


def create_deliveries_df(
    spark: SparkSession, deliveries: Iterable[Delivery]
) -> DataFrame:
    """Create a DataFrame of deliveries, staged in scratch files to keep the query plan small."""
    scratch_folder = create_scratch_folder(spark)
    json_lines = (
        json.dumps(delivery._asdict(), default=str) for delivery in deliveries
    )
    for i, page in enumerate(
        iter(lambda: "\n".join(islice(json_lines, _PAGE_ROWS)), "")
    ):
        write_bytes(spark, f"{scratch_folder}/{i}.json", page.encode())
    return spark.read.json(
        scratch_folder, "drop_date date, file_name string", mode="FAILFAST"
    )


def iter_delivery_batches(
    pending: DataFrame, drop_folder: str
) -> Iterator[list[Delivery]]:
    """Yield pending deliveries, oldest first, in batches within the configured file and byte limits.

    A delivery is validated as a whole, so it is never split; an oversized one gets its own batch.
    The driver collects names and looks up file sizes for only one batch at a time.
    """
    spark, remaining = pending.sparkSession, pending
    max_files = int(spark.conf.get(BATCH_FILES_SETTING, str(DEFAULT_BATCH_FILES)))
    while candidates := list(
        map(Delivery._make, remaining.orderBy(*Delivery._fields).take(max_files + 1))
    ):
        cumulative_sizes = accumulate(
            get_size_bytes(spark, f"{drop_folder}/{delivery.path}")
            for delivery in candidates[:max_files]
        )
        batch_size = max(
            1,
            len(
                list(
                    takewhile(
                        lambda size: size <= get_batch_bytes(spark), cumulative_sizes
                    )
                )
            ),
        )
        yield candidates[:batch_size]
        if batch_size == len(candidates):
            return
        next_key = [
            F.lit(value).alias(name)
            for name, value in candidates[batch_size]._asdict().items()
        ]
        remaining = pending.filter(F.struct(*Delivery._fields) >= F.struct(*next_key))


def read_deliveries(
    spark: SparkSession, drop_folder: str, deliveries: Iterable[Delivery]
) -> DataFrame:
    """Read deliveries as rows of ``file_name``, ``drop_date``, ``line_no`` and ``line_text``."""
    paths = [f"{drop_folder}/{escape_glob(delivery.path)}" for delivery in deliveries]
    return _numbered(_with_file_metadata(spark.read.text(paths, **_TEXT_OPTIONS)))


def read_delivery_file(spark: SparkSession, path: str, delivery: Delivery) -> DataFrame:
    """Read a file at an arbitrary path as the numbered lines of the given delivery."""
    text = _with_file_metadata(spark.read.text(escape_glob(path), **_TEXT_OPTIONS))
    return _numbered(text, delivery)


def stream_file_arrivals(spark: SparkSession, drop_folder: str) -> DataFrame:
    """Stream the ``drop_date`` of each new file, without reading file contents.

    An empty file still triggers a micro-batch, but Spark emits no row for it.
    """
    files = spark.readStream.load(
        drop_folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        **NO_FILE_AGE_LIMIT_OPTIONS,
    )
    drop_date, _ = _parse_delivery_path(F.col("path"))
    return files.select(drop_date.alias("drop_date")).dropna()


def _numbered(text: DataFrame, delivery: Delivery | None = None) -> DataFrame:
    """Add 1-based line numbers per delivery, inferring the delivery from the path if not given.

    Each task numbers the rows of its own file split. These are then offset by the line counts of
    the preceding splits, computed from one row per split, which avoids sorting the text.
    """
    indexed_lines = materialize(text.withColumn("row", F.monotonically_increasing_id()))
    split_keys = ["path", "offset"]
    delivery_keys = list(Delivery._fields)
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    delivery_cols = map(F.lit, delivery) if delivery else _parse_delivery_path(path)
    lines_before = running_sum("lines", delivery_keys, split_keys) - F.col("lines")
    split_offsets = materialize(
        indexed_lines.groupBy(*split_keys)
        .agg(F.min("row").alias("first_row"), F.count("*").alias("lines"))
        .withColumns(dict(zip(delivery_keys, delivery_cols)))
        .filter(F.col("drop_date").isNotNull())
        .select(
            *split_keys,
            *delivery_keys,
            (lines_before + 1 - F.col("first_row")).alias("shift"),
        )
    )
    line_no = (F.col("row") + F.col("shift")).alias("line_no")
    return indexed_lines.join(split_offsets, split_keys).select(
        "file_name", "drop_date", line_no, "line_text"
    )


def _is_iso_date(name: str) -> bool:
    try:
        return date.fromisoformat(name).isoformat() == name
    except ValueError:
        return False


def _parse_delivery_path(path: Column) -> tuple[Column, Column]:
    drop_date, file_name = (
        F.regexp_extract(path, _DELIVERY_PATH_PATTERN, group) for group in (1, 2)
    )
    return drop_date.try_cast("date"), file_name


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
    )
