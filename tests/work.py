"""Collect input, shuffle and output metrics for the Spark jobs run inside a ``with`` block."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_written: int = 0
    most_shuffled_to_one_task: int = 0
    retried_stages: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield a WorkloadMetrics instance that is populated when the context exits."""
    metrics = WorkloadMetrics()
    baseline_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    yield metrics
    for stage in _iter_stages(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
        metrics.rows_written += stage.outputRecords()
        metrics.retried_stages += stage.attemptId() > 0
        if stage.shuffleReadRecords() > metrics.most_shuffled_to_one_task:
            metrics.most_shuffled_to_one_task = max(
                metrics.most_shuffled_to_one_task,
                _get_max_shuffle_read_records(spark, stage),
            )


def _get_max_shuffle_read_records(spark: SparkSession, stage: JavaObject) -> int:
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    task_summary = (
        spark._jsc.sc()
        .statusStore()
        .taskSummary(stage.stageId(), stage.attemptId(), quantiles)
    )
    return int(task_summary.get().shuffleReadMetrics().readRecords().head())


def _iter_stages(spark: SparkSession) -> Iterator[JavaObject]:
    """Yield the stages retained in the application's status store, newest first."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    sc.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = (
        sc.statusStore().stageList(None, False, False, empty_quantiles, None).iterator()
    )
    while stages.hasNext():
        yield stages.next()
