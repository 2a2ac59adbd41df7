"""Test that release expiry is opt-in and deletes only a run's own superseded, unreferenced folders."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ambulytics.ingest.load import LandingZone
from ambulytics.sources import releases as publishing
from ambulytics.sources.drop_folder import BATCH_FILES_SETTING
from ambulytics.sources.releases import RETAINED_RELEASES_SETTING, Releases
from tests.compare import assert_rows_equal
from tests.made_up import (
    write_deliveries,
    make_feed_file,
    line,
    parse_datetime,
    write_warehouse,
)


def rewrite_months(releases, *months):
    """Publish a release that overwrites the given month partitions."""
    df = releases.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(months))).alias("month")
    )
    with releases.draft() as release:
        release.write(
            "rows", df.withColumn("load", F.lit(release.number)), F.col("month"), months
        )
    return release


def list_stored_partitions(folder, table="rows"):
    return sorted(
        path.name.removeprefix("part=")
        for path in Path(folder).glob(f"*/{table}/part=*")
    )


def test_expiry_is_disabled_by_default(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    for _ in range(3):
        rewrite_months(releases, "may")
    assert list_stored_partitions(tmp_path) == ["may"] * 3


def test_disk_usage_stays_bounded_over_thirty_releases(spark, configure, tmp_path):
    configure(RETAINED_RELEASES_SETTING, 2)
    releases = Releases(spark, str(tmp_path))
    published = [rewrite_months(releases, "april", "may")]
    for _ in range(29):
        published.append(rewrite_months(releases, "may"))
        assert list_stored_partitions(tmp_path) == ["april", "may", "may"]
    assert len(list(tmp_path.glob("*/contents.json"))) == 2
    assert_rows_equal(releases.latest("rows"), [("april", 1), ("may", 30)])
    assert_rows_equal(published[-2].read("rows"), [("april", 1), ("may", 29)])


def test_unused_paths_from_other_runs_are_listed_but_not_deleted(
    spark, configure, tmp_path
):
    configure(RETAINED_RELEASES_SETTING, 1)
    (tmp_path / "checkpoint").mkdir()
    earlier_release = rewrite_months(Releases(spark, str(tmp_path)), "april", "may")
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(InterruptedError), releases.draft() as aborted_draft:
        aborted_draft.write("other", spark.range(1))
        raise InterruptedError
    rewrite_months(releases, "may")
    with releases.draft() as active_draft:
        active_draft.write("other", spark.range(1))
        unused = {
            Path(path).relative_to(tmp_path).as_posix()
            for path in releases.unused_paths()
        }
    assert unused == {
        f"{earlier_release.name}/contents.json",
        f"{earlier_release.name}/rows/part=may",
        aborted_draft.name,
    }
    assert list_stored_partitions(tmp_path) == ["april", "may", "may"]


def test_failure_during_expiry_causes_no_data_loss(spark, configure, tmp_path):
    configure(RETAINED_RELEASES_SETTING, 1)
    releases = Releases(spark, str(tmp_path))
    original_locate = publishing.locate
    rewrite_months(releases, "april", "june", "may")

    def fail_on_may_partition(spark, path):
        if path.endswith("may"):
            raise InterruptedError
        return original_locate(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "locate", fail_on_may_partition)
        rewrite_months(releases, "june", "may")
    assert list_stored_partitions(tmp_path) == ["april", "june", "may", "may"]
    assert_rows_equal(releases.latest("rows"), [("april", 1), ("june", 2), ("may", 2)])
    rewrite_months(releases, "june")
    assert list_stored_partitions(tmp_path) == ["april", "june", "may"]


def test_latest_release_cannot_be_expired(spark, tmp_path):
    with pytest.raises(ValueError, match="always kept"):
        list(Releases(spark, str(tmp_path)).unused_paths(keep=0))


def test_backlog_retains_one_copy_per_partition_and_full_change_history(
    spark, configure, tmp_path
):
    configure(RETAINED_RELEASES_SETTING, 1)
    configure(BATCH_FILES_SETTING, 1)
    warehouse = write_warehouse(
        tmp_path,
        appointment_raw=[{"csn": "0", "appt_time": parse_datetime("2024-01-05")}],
    )
    feed_files = [
        make_feed_file(f"2025-02-1{n}", [line(str(n), appt_time="2025-02-20 10:00:00")])
        for n in (1, 2, 3)
    ]
    zone = LandingZone.open(spark, warehouse, warehouse)
    zone.load_folder(write_deliveries(tmp_path / "drop", sum(feed_files, [])))
    assert list_stored_partitions(zone.releases.folder, "appointment_raw") == [
        "2024-01-01",
        "2025-02-01",
    ]
    assert [
        df.count() for df in (zone.landing(), zone.changes(), zone.initial_landing)
    ] == [4, 3, 1]
