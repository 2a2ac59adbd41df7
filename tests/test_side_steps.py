"""Test that concurrent steps inherit the caller's context and propagate failures."""

import time
from pathlib import Path
from threading import Barrier

import pytest

from ambulytics.ingest.load import LandingZone
from ambulytics.session import side_steps
from ambulytics.sources.releases import Release
from ambulytics.sources.scratch import create_scratch_folder, scratch_scope
from tests.made_up import write_deliveries, make_feed_file, line, write_warehouse


def test_steps_run_concurrently_and_inherit_job_description_and_scratch_scope(spark):
    barrier = Barrier(3, timeout=30)
    context = spark.sparkContext

    def step() -> tuple[str, str]:
        barrier.wait()
        return context.getLocalProperty("spark.job.description"), create_scratch_folder(
            spark
        )

    with scratch_scope():
        with side_steps(spark) as submit:
            context.setJobDescription("daily load")
            futures = [submit(step), submit(step)]
            context.setJobDescription(None)
            barrier.wait()
        descriptions, folders = zip(*[future.result() for future in futures])
        assert descriptions == ("daily load",) * 2 and all(
            Path(folder).exists() for folder in folders
        )
    assert not any(Path(folder).exists() for folder in folders)


def test_waits_for_running_steps_when_block_raises(spark):
    with pytest.raises(InterruptedError), side_steps(spark) as submit:
        future = submit(time.sleep, 0.2)
        raise InterruptedError
    assert future.done()


def test_load_publishes_nothing_when_file_log_write_fails(spark, tmp_path):
    zone = LandingZone.open(
        spark, write_warehouse(tmp_path / "warehouse"), str(tmp_path / "output")
    )
    drop_folder = write_deliveries(
        tmp_path / "drop", make_feed_file("2025-02-11", [line("1")])
    )
    original_append = Release.append

    def fail_on_file_log(release, table, *args):
        if table == "file_log":
            raise InterruptedError
        return original_append(release, table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "append", fail_on_file_log)
        zone.load_folder(drop_folder)
    assert zone.releases.last_number() == 0
    zone.load_folder(drop_folder)
    assert [
        table.count() for table in (zone.landing(), zone.changes(), zone.file_log())
    ] == [1, 1, 1]
