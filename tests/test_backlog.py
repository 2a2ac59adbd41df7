"""Test that a delivery backlog loads in order, in bounded batches of whole deliveries."""

import os

from ambulytics import plain_sql
from ambulytics.ingest.load import LandingZone
from ambulytics.sources import drop_folder
from ambulytics.sources.drop_folder import (
    BATCH_FILES_SETTING,
    Delivery,
    create_deliveries_df,
    iter_delivery_batches,
    list_deliveries,
)
from ambulytics.sources.releases import Release
from ambulytics.sources.warehouse import BATCH_BYTES_SETTING
from ambulytics.streaming.feed import (
    run_stream_appointment_files,
    start_appointment_files,
)
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.made_up import (
    day,
    write_deliveries,
    make_feed_file,
    line,
    generate_random_tables,
    write_warehouse,
)
from tests.stops import stop_at_publishing


def test_batches_respect_file_and_byte_limits_without_splitting_deliveries(
    spark, configure, tmp_path
):
    configure(BATCH_FILES_SETTING, 3)
    configure(BATCH_BYTES_SETTING, 100)
    file_sizes = {
        **{"2025-02-10/z": 60, "2025-02-11/B": 40},
        **{"2025-02-11/a": 1},
        **{"2025-02-11/parts/0": 90, "2025-02-11/parts/1": 90},
        **{"2025-02-11/é": 0, "2025-02-12/c": 1, "2025-02-12/d": 1},
        **{"2025-02-12/e": 1},
    }
    for age, (name, size) in enumerate(file_sizes.items()):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x" * size)
        os.utime(tmp_path / name, (1e9 - age, 1e9 - age))
    pending_df = create_deliveries_df(spark, list_deliveries(spark, str(tmp_path)))
    batches = [
        [delivery.file_name for delivery in batch]
        for batch in iter_delivery_batches(pending_df, str(tmp_path))
    ]
    assert batches == [["z", "B"], ["a"], ["parts"], ["é", "c", "d"], ["e"]]


def test_long_delivery_history_is_not_inlined_in_query_plan(spark, monkeypatch):
    monkeypatch.setattr(drop_folder, "_PAGE_ROWS", 700)
    deliveries = [
        Delivery(day("2025-02-11"), f'extract "é"\n{i}') for i in range(2_000)
    ]
    deliveries_df = create_deliveries_df(spark, iter(deliveries))
    assert "extract" not in get_physical_plan(deliveries_df, "extended")
    assert_rows_equal(deliveries_df, deliveries)


def test_backlog_resumed_between_batches_matches_single_load(
    spark, configure, tangled_warehouse, tmp_path
):
    configure(BATCH_FILES_SETTING, 3)
    folders = write_deliveries(
        tmp_path / "drop", generate_random_tables(seed=1)["appointment_feed"]
    ), str(tmp_path / "output")
    zone = LandingZone.open(spark, tangled_warehouse, folders[1])
    with stop_at_publishing(after=True):
        run_stream_appointment_files(spark, tangled_warehouse, *folders)
    assert zone.verdicts().count() == 3
    landing_df = run_stream_appointment_files(spark, tangled_warehouse, *folders)
    assert zone.releases.last_number() == 3 and zone.verdicts().count() == 7
    assert_matches_sql(
        landing_df, tangled_warehouse, plain_sql.load_statement("loaded_landing")
    )
    assert_matches_sql(
        zone.file_log(), tangled_warehouse, plain_sql.load_statement("load_file_log")
    )
    changes_df = zone.changes().drop("before", "after", "load_no")
    assert_matches_sql(
        changes_df, tangled_warehouse, plain_sql.load_statement("load_change_capture")
    )


def test_load_reads_only_its_own_month_partition_of_verdicts(
    spark, tmp_path, monkeypatch
):
    zone = LandingZone.open(
        spark, write_warehouse(tmp_path / "warehouse"), str(tmp_path / "output")
    )
    opened_paths = []
    original_folders = Release.folders

    def spy_folders(release, table, *args):
        paths = original_folders(release, table, *args)
        opened_paths.extend(paths if table == "verdicts" else [])
        return paths

    def load_delivery(drop_date):
        folder = write_deliveries(
            tmp_path / "drop", make_feed_file(drop_date, [line(drop_date)])
        )
        zone.load_folder(folder, [day(drop_date)])
        return folder

    folder = load_delivery("2025-01-31")
    # An unpartitioned verdicts table is still read, and the next load partitions it by month.
    with zone.releases.draft() as release:
        release.write("verdicts", zone.verdicts())
    assert zone.waiting(folder, [day("2025-01-31")]).isEmpty()
    load_delivery("2025-02-01")
    with monkeypatch.context() as patch:
        patch.setattr(Release, "folders", spy_folders)
        load_delivery("2025-02-02")

    assert {path.rpartition("=")[2] for path in opened_paths} == {"2025-02-01"}
    assert len(zone.verdicts().inputFiles()) == 2 and zone.waiting(folder).isEmpty()
    assert_rows_equal(zone.verdicts().select("landing_rows"), [(1,), (2,), (3,)])
    assert_rows_equal(
        zone.changes(after=3).select("src_csn", "load_no"), [("2025-02-02", 4)]
    )


def test_running_stream_lists_only_modified_date_folders(spark, tmp_path, monkeypatch):
    zone = LandingZone.open(
        spark, write_warehouse(tmp_path / "warehouse"), str(tmp_path / "output")
    )
    history = [
        row
        for n in range(10, 20)
        for row in make_feed_file(f"2025-01-{n}", [line(str(n))])
    ]
    folder = write_deliveries(tmp_path / "drop", history)
    listed_paths = []
    original_list_names = drop_folder.list_names

    def spy_list_names(spark, path):
        listed_paths.append(path)
        return original_list_names(spark, path)

    query = start_appointment_files(folder, zone, "100 milliseconds")
    try:
        query.processAllAvailable()
        monkeypatch.setattr(drop_folder, "list_names", spy_list_names)
        (tmp_path / "drop" / "2025-01-12" / "restored.txt").touch()
        # Wait twice: the first call can return after a poll that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert listed_paths == [f"{folder}/2025-01-12"] and zone.verdicts().count() == 11
