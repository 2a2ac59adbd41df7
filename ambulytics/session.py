"""SparkSession setup for CLI and local use, with helpers for sharing a session across steps."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SESSION_CONFIG = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression slows the planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 4

_config_lock = Lock()
_config_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(config_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. Master and cluster size come from ``spark-submit``."""
    builder = SparkSession.builder.appName("ambulytics")
    return builder.config(
        map={**_SESSION_CONFIG, **(config_overrides or {})}
    ).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already defines it.

    Reentrant and thread-safe: the key is reference-counted and unset when the last context exits.
    """
    with _config_lock:
        is_managed = (
            _config_ref_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if is_managed:
            spark.conf.set(key, value)
            _config_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _config_lock:
                _config_ref_counts[spark, key] -= 1
                if not _config_ref_counts[spark, key]:
                    del _config_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def side_steps(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(step, *args)``, which runs a step in a thread pool and returns its future.

    Concurrent steps can use executors that another step's straggler tasks leave idle. Steps inherit
    the caller's job group and scratch scope. On exit, waits for all steps and raises if any failed.
    """
    futures: list[Future] = []

    def submit(step: Callable, *args: object) -> Future:
        futures.append(
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step), *args
            )
        )
        return futures[-1]

    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        yield submit
    for future in futures:
        future.result()
