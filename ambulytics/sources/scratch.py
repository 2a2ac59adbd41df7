"""Materialize intermediate tables to the cluster's shared storage, where they survive executor loss.

Every scratch folder is new and uniquely named. It is deleted when the enclosing ``scratch_scope``
exits or, if there is none, when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ambulytics.session import default_setting
from ambulytics.sources.filesystem import locate

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, scoped: bool = True) -> str:
    """Create an empty folder that all executors can access and return its path."""
    folder = f"{_get_shared_folder(spark)}/ambulytics-{uuid4().hex}"
    filesystem, hadoop_path = locate(spark, folder)
    filesystem.mkdirs(hadoop_path)
    scope = _scratch_scope.get() if scoped else None
    if scope is None:
        filesystem.deleteOnExit(hadoop_path)
    else:
        scope.callback(filesystem.delete, hadoop_path, True)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_scratch_scope.reset, _scratch_scope.set(cleanup))
        yield


def materialize(df: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back, in ``reader_session`` if given.

    This truncates the lineage and gives Spark accurate size statistics, which determine whether
    a join can broadcast the result.
    """
    spark = reader_session or df.sparkSession
    return _store(df, spark, create_scratch_folder(spark))


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and clean up intermediate data.

    Intermediate tables and shuffle files are deleted when the function returns, so a job's peak
    disk usage is that of its largest step rather than the sum of all steps.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = df.sparkSession
        folder = create_scratch_folder(spark)
        with scratch_scope(), default_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            return _store(step(df, *args, **kwargs), spark, folder)

    return wrapper


def _store(df: DataFrame, reader_session: SparkSession, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return reader_session.read.schema(df.schema).parquet(f"{folder}/rows")


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="ambulytics-")
