"""Run vectorized code on the executors, over chunks of text that fit in a Python worker's memory."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import islice
from pathlib import Path
from threading import Lock
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import ambulytics
from ambulytics.llm.arrays import lengths_to_offsets
from ambulytics.session import default_setting
from ambulytics.sources.filesystem import locate, write_bytes
from ambulytics.sources.scratch import create_scratch_folder

CHUNK_BYTES = 2 * 1024**2
MAX_CHUNK_ROWS = 2**15
# Split chunks into parts small enough for their intermediate arrays to stay in the CPU cache.
_PARTS_PER_CHUNK = 5

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_Result = TypeVar("_Result")

_ship_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def in_small_batches(step: Callable[..., _Result]) -> Callable[..., _Result]:
    """Decorate a DataFrame function so that its jobs use Arrow batches of about ``CHUNK_BYTES``.

    Spark's default batch of 10,000 texts takes tens of megabytes, and an executor holds several
    copies of it off-heap. A batch size explicitly set on the session is not overridden.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> _Result:
        with default_setting(df.sparkSession, BATCH_BYTES_SETTING, str(CHUNK_BYTES)):
            return step(df, *args, **kwargs)

    return wrapper


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` and return the resulting rows. See ``split_batch``."""
    ship_library(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(func, split_batch(batch))
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def map_and_combine_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], _Result],
    combine: Callable[[list[_Result]], pa.Table],
    schema: str,
    n_chunks: int,
) -> DataFrame:
    """Apply ``func`` to each part of a chunk and ``combine`` the results, ``n_chunks`` chunks at a time."""
    ship_library(df.sparkSession)
    part_bytes = CHUNK_BYTES // _PARTS_PER_CHUNK

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            func(part) for batch in batches for part in split_batch(batch, part_bytes)
        )
        while partial_results := list(islice(results, n_chunks * _PARTS_PER_CHUNK)):
            yield from combine(partial_results).to_batches()
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def map_rows(df: DataFrame, func: Callable[[dict], pa.Table], schema: str) -> DataFrame:
    """Flat-map ``func`` over the rows of ``df``. Intended for rows that each pack many records."""
    ship_library(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from func(batch.slice(index, 1).to_pylist()[0]).to_batches()
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def apply_chunked_udf(
    spark: SparkSession,
    func: Callable[[pa.RecordBatch], pa.Array | np.ndarray | list],
    result_type: str,
    **inputs: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of the named inputs. It must return one value per row."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_batch(pa.RecordBatch.from_struct_array(batch)):
                yield pa.array(func(chunk), arrow_type)
        _release_memory()

    return run(F.struct(*[column.alias(name) for name, column in inputs.items()]))


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group ``df`` by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    ship_library(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def estimate_group_count(spark: SparkSession, total: int, per_group: int) -> int:
    """Return the group count for a target size of ``per_group``, and at least the shuffle partition count."""
    return max(
        math.ceil(total / per_group),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def split_batch(
    batch: pa.RecordBatch, n_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into chunks of about ``n_bytes`` (default ``CHUNK_BYTES``).

    Size is measured on the first column: in bytes for text, or in elements for a list.
    """
    first_column = batch.column(0)
    sizes = (
        pc.list_value_length(first_column)
        if pa.types.is_list(first_column.type)
        else pc.binary_length(first_column)
    )
    weights = np.maximum(sizes.fill_null(0).to_numpy(), CHUNK_BYTES // MAX_CHUNK_ROWS)
    chunk_ids = lengths_to_offsets(weights)[:-1] // (n_bytes or CHUNK_BYTES)
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without having it installed."""
    package_dir = Path(ambulytics.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark has already distributed.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{create_scratch_folder(spark, scoped=False)}/{package_dir.name}-modules.zip"
        write_bytes(spark, path, buffer.getvalue())
        filesystem, hadoop_path = locate(spark, path)
        spark.sparkContext.addPyFile(filesystem.makeQualified(hadoop_path).toString())
        _shipped_contexts.add(spark.sparkContext)


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
