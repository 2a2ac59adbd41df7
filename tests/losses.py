"""Simulate executor loss to force Spark to recompute stages mid-job."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from tests.work import measured_work

_POLL_SECONDS = 0.002
_FAILURE_INTERVAL_SECONDS = 0.7


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Periodically unregister all shuffle output while the block runs, at most once per job.

    The test is skipped if no stage happened to be retried, since recovery was not exercised.
    """
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    done = Event()

    def inject_shuffle_loss() -> None:
        affected_jobs: set[int] = set()
        while not done.wait(_POLL_SECONDS):
            if candidate_jobs := set(status_tracker.getActiveJobsIds()) - affected_jobs:
                stages = [
                    status_tracker.getStageInfo(stage_id)
                    for stage_id in status_tracker.getActiveStageIds()
                ]
                if any(
                    stage and 0 < stage.numCompletedTasks < stage.numTasks
                    for stage in stages
                ):
                    map_output_tracker.removeOutputsOnExecutor("driver")
                    affected_jobs |= candidate_jobs
                    done.wait(_FAILURE_INTERVAL_SECONDS)

    with measured_work(spark) as metrics, ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            done.set()
        future.result()
    if not metrics.retried_stages:
        pytest.skip("no loss hit a running stage")
