"""Integration tests for file ingestion: load rules, atomicity and recovery after interruption."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ambulytics import plain_sql
from ambulytics.ingest.load import (
    LandingZone,
    run_load_appointment_files,
    run_load_fixed_path_daily,
)
from ambulytics.ingest.restatement import (
    TOTALS_TABLE,
    compute_monthly_totals,
    update_totals,
)
from ambulytics.plans.nightly import run_nightly_refresh
from ambulytics.sources.releases import Releases
from ambulytics.sources.warehouse import read_table
from ambulytics.streaming.appointments import run_stream_monthly_visit_counts
from ambulytics.streaming.feed import run_stream_appointment_files
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.made_up import (
    add_file,
    make_calendar,
    day,
    write_deliveries,
    make_feed_file,
    make_df,
    line,
    parse_datetime,
    generate_random_tables,
    make_visit,
    write_warehouse,
)
from tests.stops import stop_after_writing
from tests.work import measured_work

FIRST_FILE = [line("2", payor_id="100.0"), line("3", payor_id="10.05", pcp_name="NULL")]
ROWS_BEFORE_LOAD = [("1", "7.0", "A"), ("2", "8", "B")]
ROWS_AFTER_LOAD = [("1", "7", "A"), ("2", "100", None), ("3", "105", None)]


@pytest.fixture
def warehouse(tmp_path):
    return write_warehouse(
        tmp_path / "warehouse",
        appointment=[
            make_visit("2023-07-05", csn="10"),
            make_visit("2024-07-05", csn="11"),
        ],
        appointment_raw=[
            dict(zip(("csn", "payor_id", "pcp_name"), row)) for row in ROWS_BEFORE_LOAD
        ],
        etl_file_log=[
            {"import_date": day("2025-01-01"), "rows_inserted": 9, "file_name": "old"}
        ],
    )


@pytest.fixture
def zone(spark, warehouse, tmp_path):
    return LandingZone.open(spark, warehouse, str(tmp_path / "output"))


@pytest.fixture
def send(tmp_path):
    """Return a helper that writes one feed file and returns the drop folder path."""
    return lambda arrival_date, lines: write_deliveries(
        tmp_path / "drop", make_feed_file(arrival_date, lines)
    )


def assert_zone(zone, expected_landing, expected_log):
    assert_rows_equal(
        zone.landing().select("csn", "payor_id", "pcp_name"), expected_landing
    )
    assert_rows_equal(
        zone.file_log().select("rows_inserted", "rows_updated"),
        [(9, None), *expected_log],
    )


def test_files_are_merged_cleaned_and_logged_once(zone, send):
    drop_folder = send("2025-02-11", FIRST_FILE)
    zone.load_folder(drop_folder)
    zone.load_folder(drop_folder)
    assert_zone(zone, ROWS_AFTER_LOAD, [(1, 1)])
    send("2025-02-12", FIRST_FILE)
    zone.load_folder(send("2025-02-13", []))
    assert_zone(zone, ROWS_AFTER_LOAD, [(1, 1), (None, 2)])
    assert_rows_equal(
        zone.changes().groupBy("action").count(), [("INSERT", 1), ("UPDATE", 3)]
    )


def test_backdated_file_is_loaded_once(zone, send):
    zone.load_folder(send("2025-02-11", FIRST_FILE))
    drop_folder = send("2020-01-06", [line("4", payor_id="5", pcp_name="C")])
    zone.load_folder(drop_folder)
    assert_zone(zone, [*ROWS_AFTER_LOAD, ("4", "5", "C")], [(1, 1), (1, None)])
    assert zone.waiting(drop_folder).isEmpty()


def test_rejected_files_are_reported_and_leave_landing_table_unchanged(
    zone, send, caplog
):
    send("2025-02-11", [line("2"), line("2")])
    replace(zone, max_bad_lines=0).load_folder(
        send("2025-02-12", [line("2"), "cut short"])
    )
    assert_zone(zone, ROWS_BEFORE_LOAD, [])
    assert_rows_equal(
        zone.verdicts().select("repeated_csns", "accepted"), [(1, False), (0, False)]
    )
    assert_rows_equal(
        zone.quarantine().select("line_no", "line_text"), [(3, "cut short")]
    )
    assert "refused extract_2025-02-12.txt: 1 of 2 lines are bad" in caplog.text


@pytest.mark.parametrize("table", ["file_log", "appointment_raw"])
def test_interrupted_load_is_not_published_and_completes_on_rerun(zone, send, table):
    drop_folder = send("2025-02-11", FIRST_FILE)
    with stop_after_writing(table):
        zone.load_folder(drop_folder)
    assert_zone(zone, ROWS_BEFORE_LOAD, [])
    zone.load_folder(drop_folder)
    assert_zone(zone, ROWS_AFTER_LOAD, [(1, 1)])


def test_repair_is_atomic_and_later_loads_build_on_it(spark, zone, send, tmp_path):
    with stop_after_writing("appointment_raw"):
        zone.repair()
    assert_zone(zone, ROWS_BEFORE_LOAD, [])
    zone.repair()
    assert_zone(zone, [("1", "7", "A"), ("2", "8", "B")], [])
    zone.load_folder(send("2025-02-11", [line("3", appt_status="Completed")]))
    assert_zone(
        zone, [("1", "7", "A"), ("2", "8", "B"), ("3", None, None)], [(1, None)]
    )
    totals = Releases(spark, str(tmp_path / TOTALS_TABLE))
    update_totals(zone, totals)
    assert_rows_equal(totals.latest(TOTALS_TABLE), [(None, None, 1)])


def test_load_succeeds_without_existing_file_log(spark, send, tmp_path):
    make_df(spark, "appointment_raw").write.parquet(
        str(tmp_path / "appointment_raw.parquet")
    )
    zone = LandingZone.open(spark, str(tmp_path), str(tmp_path))
    zone.load_folder(send("2025-02-11", FIRST_FILE))
    assert_rows_equal(zone.file_log().select("rows_inserted"), [(2,)])


def test_fixed_path_file_is_loaded_once_per_day(spark, warehouse, zone, tmp_path):
    file_path = tmp_path / "rolling.txt"
    file_path.write_text("\n".join(["header", *FIRST_FILE]))
    for run_date in ("2025-02-11", "2025-02-11", "2025-02-12"):
        history_df = run_load_fixed_path_daily(
            spark, warehouse, str(file_path), day(run_date), str(tmp_path / "output")
        )
    assert_zone(zone, ROWS_AFTER_LOAD, [(1, 1), (None, 2)])
    assert_rows_equal(
        history_df.drop("run_date"), [(True, 0, 1, 1, 3, 0), (True, 0, None, 2, 3, 0)]
    )


def test_small_file_rewrites_only_affected_month_partitions(spark, send, tmp_path):
    existing_rows = [
        {"csn": f"{n:05d}", "appt_time": parse_datetime(f"2024-{n % 12 + 1:02d}-15")}
        for n in range(24_000)
    ]
    existing_rows += [
        {"csn": "undated"},
        {"csn": "0", "appt_time": parse_datetime("2020-01-01"), "payor_id": "1..00"},
    ]
    zone = LandingZone.open(
        spark, write_warehouse(tmp_path, appointment_raw=existing_rows), str(tmp_path)
    )
    zone.load_folder(send("2025-02-11", []))

    def load_and_get_rewritten_months(arrival_date, lines):
        zone.load_folder(send(arrival_date, lines))
        release = zone.releases.current()
        partitions = release.parts["appointment_raw"]
        return {
            month
            for month, (folder,) in partitions.items()
            if folder.startswith(release.name)
        }

    rescheduled_line = line("00000", appt_time="2025-06-01 10:00:00")
    with measured_work(spark) as metrics:
        assert load_and_get_rewritten_months("2025-02-12", [rescheduled_line]) == {
            "2020-01-01",
            "2024-01-01",
            "2025-06-01",
        }
    assert metrics.rows_read < 1.5 * len(existing_rows) and metrics.rows_written < 2_100
    assert load_and_get_rewritten_months("2025-02-13", [line("00000")]) == {"none"}
    assert zone.landing().count() == len(existing_rows)
    outside_2024_df = zone.landing().filter(
        "appt_time IS NULL OR year(appt_time) != 2024"
    )
    assert_rows_equal(
        outside_2024_df.select("csn", "payor_id"),
        [("0", "1"), ("00000", None), ("undated", None)],
    )


def test_one_old_encounter_in_daily_file_does_not_scan_intervening_years(
    spark, zone, send
):
    appt_time = F.expr(
        "TIMESTAMP_NTZ '2020-01-15' + make_ym_interval(0, int(id div 5000))"
    )
    existing_df = spark.range(300_000).select(
        F.format_string("%06d", "id").alias("csn"), appt_time.alias("appt_time")
    )
    landing_df = make_df(spark, "appointment_raw").unionByName(
        existing_df, allowMissingColumns=True
    )
    zone = replace(zone, initial_landing=landing_df)
    zone.load_folder(send("2025-02-11", []))
    feed_lines = [
        line(f"{n:06d}", appt_time="2024-12-20 10:00:00")
        for n in (7, *range(296_000, 301_000))
    ]
    with measured_work(spark) as metrics:
        zone.load_folder(send("2025-02-12", feed_lines))
    assert metrics.rows_read < 150_000
    assert_rows_equal(
        zone.changes().groupBy("action").count(), [("INSERT", 1_000), ("UPDATE", 4_001)]
    )
    assert zone.landing().count() == 301_000
    for file_path in (
        zone.releases.current().read("appointment_raw", ["2024-12-01"]).inputFiles()
    ):
        keys = pq.read_table(file_path, columns=["csn"])["csn"].to_pylist()
        assert keys == sorted(keys)


def test_scattered_late_updates_do_not_shuffle_unaffected_rows(
    spark, configure, zone, send
):
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)
    existing_df = spark.range(60_000).select(F.format_string("%06d", "id").alias("csn"))
    landing_df = make_df(spark, "appointment_raw").unionByName(
        existing_df, allowMissingColumns=True
    )
    zone = replace(zone, initial_landing=landing_df)
    zone.repair()
    feed_lines = [line(f"{n:06d}", payor_id="7.0") for n in range(0, 60_001, 200)]
    with measured_work(spark) as metrics:
        zone.load_folder(
            send("2025-02-11", [*feed_lines, line("NULL", payor_id="8.0")])
        )
    assert metrics.rows_shuffled < 30_000
    counts_df = zone.landing().groupBy("payor_id").agg(F.count("*"), F.count("csn"))
    assert_rows_equal(counts_df, [(None, 59_700, 59_700), ("7", 301, 301), ("8", 1, 0)])


def test_key_lookup_runs_once_per_load_and_is_skipped_for_rejected_file(
    spark, configure, zone, send
):
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)
    existing_df = spark.range(60_000).select(F.format_string("%06d", "id").alias("csn"))
    landing_df = make_df(spark, "appointment_raw").unionByName(
        existing_df, allowMissingColumns=True
    )
    zone = replace(zone, initial_landing=landing_df)
    zone.repair()
    feed_lines = [line(f"{n:06d}") for n in range(0, 60_001, 200)]
    with measured_work(spark) as rejected_metrics:
        zone.load_folder(send("2025-02-11", [*feed_lines, feed_lines[0]]))
    with measured_work(spark) as accepted_metrics:
        zone.load_folder(send("2025-02-12", feed_lines))
    assert rejected_metrics.rows_read < 6_000
    assert accepted_metrics.rows_read < 4.5 * 60_000
    assert_rows_equal(
        zone.verdicts().select("accepted", "landing_rows"),
        [(False, 60_000), (True, 60_001)],
    )


def test_incremental_load_scans_table_only_for_key_lookup_and_rewrite(
    spark, configure, zone, send
):
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)
    existing_df = spark.range(60_000).select(F.format_string("%06d", "id").alias("csn"))
    landing_df = make_df(spark, "appointment_raw").unionByName(
        existing_df, allowMissingColumns=True
    )
    zone = replace(zone, initial_landing=landing_df)
    zone.repair()
    with measured_work(spark) as metrics:
        zone.load_folder(
            send("2025-02-11", [line(f"{n:06d}") for n in range(0, 60_001, 200)])
        )
    assert metrics.rows_read < 2.5 * 60_000
    assert zone.verdicts().first().landing_rows == zone.landing().count() == 60_001


def test_partition_counts_track_duplicate_null_and_dirty_rows_across_months(
    spark, send, tmp_path
):
    completed_fields = {
        "appt_status": "Completed",
        "appt_time": parse_datetime("2024-01-15"),
    }
    existing_rows = [{"csn": "1", **completed_fields}] * 2 + [
        {"csn": "2"},
        {"appt_status": "completed "},
    ]
    zone = LandingZone.open(
        spark, write_warehouse(tmp_path, appointment_raw=existing_rows), str(tmp_path)
    )
    zone.repair()
    march, april = ({"appt_time": f"2024-0{month}-15 10:00:00"} for month in (3, 4))
    send(
        "2025-02-11",
        [line("1", **march), line("3", **march), line("NULL", appt_status="Completed")],
    )
    update_lines = [
        line("1", appt_status="Completed", payor_id="1..00", **april),
        line("3", appt_status="NULL"),
    ]
    zone.load_folder(send("2025-02-12", update_lines))
    assert zone.releases.current().notes["months"] == {
        "none": {"landing_rows": 4, "completed_rows": 2, "unclean": 0},
        "2024-04-01": {"landing_rows": 2, "completed_rows": 2, "unclean": 2},
    }
    assert_rows_equal(
        zone.landing().select("csn"),
        [(csn,) for csn in ("1", "1", "2", "3", None, None)],
    )


@pytest.mark.usefixtures("any_key_size")
def test_initial_and_incremental_loads_preserve_duplicate_and_null_encounter_ids(
    spark, send, tmp_path
):
    existing_rows = [
        {"csn": csn, "payor_id": "old"}
        for csn in ("1", "1", "1", "2", "2", None, None, "NULL")
    ]
    zone = LandingZone.open(
        spark, write_warehouse(tmp_path, appointment_raw=existing_rows), str(tmp_path)
    )
    for arrival_date, payor_id in (("2025-02-11", "first"), ("2025-02-12", "later")):
        zone.load_folder(
            send(
                arrival_date,
                [line(csn, payor_id=payor_id) for csn in ("1", "3", "NULL")],
            )
        )
    assert_rows_equal(
        zone.landing().groupBy("csn", "payor_id").count(),
        [("1", "later", 3), ("2", "old", 2), ("3", "later", 1)]
        + [(None, "old", 2), (None, "first", 1), (None, "later", 1)],
    )
    assert_rows_equal(
        zone.file_log().select("rows_inserted", "rows_updated"), [(1, 4), (1, 4)]
    )


@pytest.mark.parametrize(
    "job", [run_load_appointment_files, run_stream_appointment_files]
)
def test_zero_byte_file_is_accepted_and_triggers_cleaning(
    spark, warehouse, zone, tmp_path, job
):
    (tmp_path / "drop" / "2025-02-11").mkdir(parents=True)
    (tmp_path / "drop" / "2025-02-11" / "nothing.txt").touch()
    for _ in range(2):
        job(spark, warehouse, str(tmp_path / "drop"), str(tmp_path / "output"))
    assert_zone(zone, [("1", "7", "A"), ("2", "8", "B")], [])
    assert_rows_equal(
        zone.verdicts().select("file_name", "accepted"), [("nothing.txt", True)]
    )


def test_cp1252_text_is_quarantined_unless_configured_encoding_matches(zone, tmp_path):
    name = "Muñoz – O’Neil"
    for arrival_date, encoding in (("2025-02-11", "utf-8"), ("2025-02-12", "cp1252")):
        (tmp_path / arrival_date).mkdir()
        (tmp_path / arrival_date / "file.txt").write_text(
            f"\n{line('1', pcp_name=name)}\n", "cp1252"
        )
        replace(zone, encoding=encoding).load_folder(str(tmp_path))
    assert_rows_equal(
        zone.quarantine().select("line_no", "reason"), [(2, "bad_encoding")]
    )
    assert_zone(zone, [("1", None, name), ("2", "8", "B")], [(None, 1)])


def test_restarted_stream_matches_batch_load(spark, tangled_warehouse, tmp_path):
    feed = generate_random_tables(seed=1)["appointment_feed"]
    output = str(tmp_path / "output")
    zone = LandingZone.open(spark, tangled_warehouse, output)
    totals = Releases.open(spark, output, TOTALS_TABLE)
    for days in ([10], [11], [12, 13]):
        drop_folder = write_deliveries(
            tmp_path / "drop", [r for r in feed if r["drop_date"].day in days]
        )
        if days == [11]:
            with stop_after_writing("changes"):
                run_stream_appointment_files(
                    spark, tangled_warehouse, drop_folder, output
                )
        run_stream_appointment_files(spark, tangled_warehouse, drop_folder, output)
        if days != [11]:
            update_totals(zone, totals)
    update_totals(zone, totals)
    assert_matches_sql(
        zone.landing(), tangled_warehouse, plain_sql.load_statement("loaded_landing")
    )
    assert_matches_sql(
        zone.file_log(), tangled_warehouse, plain_sql.load_statement("load_file_log")
    )
    assert_rows_equal(
        totals.latest(TOTALS_TABLE), compute_monthly_totals(zone.landing()).collect()
    )


def test_failed_nightly_refresh_leaves_previous_reports_readable(
    spark, warehouse, zone, send, tmp_path
):
    output = str(tmp_path / "output")
    reports = Releases.open(spark, output, "reporting")

    def refresh_and_get_visit_count():
        return (
            run_nightly_refresh(spark, warehouse, str(tmp_path / "drop"), output)
            .first()
            .visits
        )

    assert refresh_and_get_visit_count() == 1
    visit_fields = {
        "dept_specialty_name": "FAMILY MEDICINE",
        "appt_time": "2024-07-09 10:00:00",
    }
    send("2025-02-11", [line("12", appt_status="Completed", **visit_fields)])
    with stop_after_writing("kpi_history"):
        refresh_and_get_visit_count()
    assert reports.latest("kpi_current").first().visits == 1
    assert refresh_and_get_visit_count() == 2
    last_release_number = reports.last_number()
    send("2025-02-12", [line("13"), line("13")])
    assert refresh_and_get_visit_count() == 2
    assert reports.last_number() == last_release_number
    assert zone.file_log().count() == 2


def test_read_table_returns_refresh_published_to_warehouse(spark, send, tmp_path):
    org_unit = {
        "department_name": "North",
        "activity_name": "a",
        "subdivision_name": "s",
    }
    appointments = [
        make_visit("2024-07-05", csn=csn, rescheduled_from_csn="0", **org_unit)
        for csn in "12"
    ]
    appointments.append(
        make_visit("2024-07-05", csn="3", **{**org_unit, "activity_name": "stray"})
    )
    warehouse = write_warehouse(tmp_path / "warehouse", appointment=appointments)
    visit_fields = {"department_name": "North", "appt_time": "2024-08-09 10:00:00"}
    drop_folder = send(
        "2025-02-11", [line("1", **visit_fields), line("4", **visit_fields)]
    )
    run_nightly_refresh(spark, warehouse, drop_folder, output=warehouse)
    assert read_table(spark, warehouse, "appointment_raw").count() == 2
    assert_rows_equal(
        read_table(spark, warehouse, "appointment").selectExpr(
            "csn", "month(month_start)", "activity_name", "rescheduled_from_csn"
        ),
        [
            ("1", 8, "a", "0"),
            ("2", 7, "a", "0"),
            ("3", 7, "stray", None),
            ("4", 8, "a", None),
        ],
    )


def test_incremental_refresh_merges_loads_and_extract_files_by_fiscal_year(
    spark, send, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    warehouse = str(tmp_path / "warehouse")
    org_unit = {
        "department_name": "North",
        "activity_name": "a",
        "subdivision_name": "s",
    }
    historical_visits = [
        make_visit(f"{year}-01-05", csn=str(year), **org_unit)
        for year in range(2021, 2026)
    ]
    add_file(warehouse_dir, "appointment", "history", historical_visits)
    add_file(warehouse_dir, "appointment_raw", "none", [])
    add_file(
        warehouse_dir, "dim_date", "all", make_calendar("2021-01-01", "2025-12-31")
    )
    reports = Releases.open(spark, warehouse, "reporting")

    def refresh_and_get_rewritten_years():
        run_nightly_refresh(spark, warehouse, str(tmp_path / "drop"), output=warehouse)
        release = reports.current()
        partitions = release.parts["appointment"]
        return {
            year
            for year, (path,) in partitions.items()
            if path.startswith(release.name)
        }

    send("2025-02-11", [line("landed", appt_time="2025-01-09 10:00:00")])
    assert len(refresh_and_get_rewritten_years()) == 5
    completed_fields = {"department_name": "North", "appt_status": "Completed"}
    send(
        "2025-02-12",
        [line("2022", appt_time="2024-01-09 10:00:00", **completed_fields)],
    )
    assert refresh_and_get_rewritten_years() == {"2024"}
    late_visits = [
        make_visit("2023-01-06", csn="late"),
        make_visit("2021-01-06", csn="landed"),
    ]
    add_file(warehouse_dir, "appointment", "late", late_visits)
    assert refresh_and_get_rewritten_years() == {"2023", "2025"}

    assert_rows_equal(
        read_table(spark, warehouse, "appointment").select(
            "csn", "fiscal_year", "activity_name"
        ),
        [(str(year), year, "a") for year in (2021, 2023, 2024, 2025)]
        + [("2022", 2024, "a"), ("landed", 2025, None), ("late", 2023, None)],
    )
    yearly_totals_df = (
        reports.latest("kpi_history")
        .groupBy("fiscal_year")
        .sum("specialty_monthly_total")
    )
    assert_rows_equal(yearly_totals_df, [(2023, 2), (2024, 2)])
    streamed_counts_df = run_stream_monthly_visit_counts(spark, warehouse).select(
        "fiscal_year", "visits"
    )
    assert_rows_equal(
        streamed_counts_df, [(2021, 2), (2022, 1), (2023, 2), (2024, 1), (2025, 1)]
    )
