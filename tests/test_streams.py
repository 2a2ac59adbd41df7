"""Test that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ambulytics import plain_sql
from ambulytics.plans.catalog import find_jobs
from ambulytics.sources.releases import Releases
from ambulytics.sources.warehouse import BATCH_BYTES_SETTING, stream_table
from ambulytics.streaming.appointments import (
    read_no_pcp_watchlist,
    start_no_pcp_watchlist,
)
from ambulytics.streaming.charges import (
    run_stream_daily_charge_totals,
    run_stream_visit_charge_match,
)
from ambulytics.streaming.keyed import replace_rows, read_rows_by_key
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.made_up import (
    add_file,
    day,
    make_feed_file,
    line,
    generate_random_tables,
    make_visit,
)
from tests.stops import stop_at_publishing
from tests.work import measured_work

TABLES = generate_random_tables(seed=1)

STREAMED_TABLES = {
    "stream_monthly_visit_counts": ["appointment"],
    "stream_no_pcp_watchlist": ["appointment"],
    "stream_care_episodes": ["appointment"],
    "stream_daily_charge_totals": ["charges"],
    "stream_encounter_classes": ["charges"],
    "stream_visit_charge_match": ["appointment", "charges"],
    "stream_order_set_counts": ["order_activations"],
    "stream_status_transitions": ["appointment_feed"],
}


def split_into_thirds(table):
    """Split a table's rows into three random batches; split the feed by whole file, oldest first."""
    rows = TABLES[table]
    if table == "appointment_feed":
        return [
            [r for r in rows if min(r["drop_date"].day, 12) == n] for n in (10, 11, 12)
        ]
    shuffled = random.Random(2).sample(rows, len(rows))
    return [shuffled[batch_index::3] for batch_index in range(3)]


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_processes_rows_exactly_once_across_restarts(
    spark, tangled_warehouse, tmp_path, name
):
    warehouse = tmp_path / "warehouse"
    if "appointment" not in STREAMED_TABLES[name]:
        add_file(warehouse, "appointment", "all", TABLES["appointment"])

    def run_stream(batch_index=None):
        for table in STREAMED_TABLES[name] if batch_index is not None else []:
            add_file(
                warehouse, table, batch_index, split_into_thirds(table)[batch_index]
            )
        return find_jobs()[name](spark, str(warehouse), output=str(tmp_path / "output"))

    run_stream(batch_index=0)
    with stop_at_publishing(after=False):
        run_stream(batch_index=1)
    with stop_at_publishing(after=True):
        run_stream()
    assert_matches_sql(
        run_stream(batch_index=2), tangled_warehouse, plain_sql.load_statement(name)
    )


@pytest.mark.parametrize(
    "order", [("appointment", "charges"), ("charges", "appointment")]
)
def test_posting_window_bounds_are_inclusive_in_either_arrival_order(
    spark, tmp_path, order
):
    post_dates_by_lag = {
        -1: "2024-02-29",
        0: "2024-03-01",
        30: "2024-03-31",
        31: "2024-04-01",
    }
    rows_by_table = {
        "appointment": [
            make_visit("2024-03-01", csn=str(lag)) for lag in post_dates_by_lag
        ],
        "charges": [
            {"tx_id": lag, "pat_enc_csn_id": str(lag), "post_date": day(post_date)}
            for lag, post_date in post_dates_by_lag.items()
        ],
    }
    add_file(tmp_path, order[1], "empty", [])
    for table in order:
        add_file(tmp_path, table, "rows", rows_by_table[table])
        matches_df = run_stream_visit_charge_match(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_rows_equal(matches_df.select("days_to_post"), [(0,), (30,)])


def test_backlog_is_split_into_micro_batches(
    spark, configure, tangled_warehouse, tmp_path
):
    configure(BATCH_BYTES_SETTING, 1)
    for batch_index, rows in enumerate(split_into_thirds("charges")):
        add_file(tmp_path, "charges", batch_index, rows)
    totals_df = run_stream_daily_charge_totals(
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert (
        Releases.open(
            spark, str(tmp_path / "output"), "daily_charge_totals"
        ).last_number()
        == 3
    )
    assert_matches_sql(
        totals_df,
        tangled_warehouse,
        plain_sql.load_statement("stream_daily_charge_totals"),
    )


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    output = str(tmp_path / "output")
    add_file(tmp_path, "charges", "recent", [{"tx_id": 1}])
    run_stream_daily_charge_totals(spark, str(tmp_path), output)
    add_file(tmp_path, "charges", "old", [{"tx_id": 2}])
    os.utime(tmp_path / "charges.parquet" / "old.parquet", (1e9, 1e9))
    assert (
        run_stream_daily_charge_totals(spark, str(tmp_path), output)
        .first()
        .charge_lines
        == 2
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    releases = Releases(spark, str(tmp_path / "output"))
    add_file(
        tmp_path,
        "appointment",
        "first",
        [make_visit("2024-01-05", mrn=mrn) for mrn in "ab"],
    )
    appointment_df = stream_table(spark, str(tmp_path), "appointment")
    query = start_no_pcp_watchlist(
        appointment_df, releases, day("2022-02-01"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert read_no_pcp_watchlist(releases).count() == 2
        add_file(
            tmp_path,
            "appointment",
            "second",
            [make_visit("2024-01-06", mrn="a", pcp_prov_id="1")],
        )
        # The first call can return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(read_no_pcp_watchlist(releases).select("mrn"), [("b",)])


@pytest.mark.parametrize(
    "name", ["stream_monthly_visit_counts", "stream_no_pcp_watchlist"]
)
def test_stream_leaves_session_config_unchanged(spark, empty_warehouse, name):
    original_conf = spark.conf.getAll
    find_jobs()[name](spark, empty_warehouse)
    assert spark.conf.getAll == original_conf


def test_stream_raises_when_resuming_without_checkpoint(
    spark, tangled_warehouse, tmp_path
):
    with Releases.open(spark, str(tmp_path), "daily_charge_totals").draft():
        pass
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        run_stream_daily_charge_totals(spark, tangled_warehouse, str(tmp_path))


def test_stream_fails_fast_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table charges"):
        run_stream_daily_charge_totals(spark, str(tmp_path))


def test_keyed_table_files_match_current_rows_after_upserts_and_deletes(
    spark, tmp_path
):
    releases, rng, expected = Releases(spark, str(tmp_path)), random.Random(4), {}
    for _ in range(6):
        changes = {key: rng.randrange(-2, 6) for key in rng.sample(range(12), 4)}
        affected_partitions = {
            *changes.values(),
            *[expected[key] for key in changes.keys() & expected],
        }
        expected = {
            key: value for key, value in (expected | changes).items() if value > 0
        }
        with releases.draft() as release:
            changes_df = spark.createDataFrame(changes.items(), "key int, value int")
            existing_df = read_rows_by_key(release, "values", changes_df, "key")
            replace_rows(
                release,
                "values",
                existing_df,
                changes_df.filter("value > 0"),
                "key",
                F.col("value"),
            )
        assert_rows_equal(
            spark.read.parquet(*release.folders("values")), expected.items()
        )
        partitions = release.parts["values"].items()
        rewritten_partitions = {
            int(partition)
            for partition, (folder,) in partitions
            if folder.startswith(release.name)
        }
        assert rewritten_partitions == affected_partitions & set(expected.values())


def make_history_rows(table, row_ids):
    """Build one row per ID; appointments and charges get about 1,000 rows per month from 2022."""
    dates_by_id = {n: day("2022-01-01") + timedelta(n % 40_000 // 33) for n in row_ids}
    if table == "appointment_feed":
        lines = [line(f"{n % 40_000:05d}", appt_status=f"status {n}") for n in row_ids]
        return make_feed_file("2025-02-11", lines, f"{max(row_ids):06d}.txt")
    if table == "appointment":
        return [
            make_visit(str(row_date), csn=f"{n:05d}", mrn=str(n % 9_000))
            for n, row_date in dates_by_id.items()
        ]
    return [
        {"tx_id": n, "pat_enc_csn_id": f"{n:05d}", "cpt_code": "99213"}
        | dict.fromkeys(["orig_service_date", "post_date"], row_date)
        for n, row_date in dates_by_id.items()
    ]


@pytest.mark.parametrize(
    ("name", "most_read"),
    [
        ("stream_care_episodes", 100),
        ("stream_encounter_classes", 4_000),
        ("stream_daily_charge_totals", 6_000),
        ("stream_visit_charge_match", 16_000),
        ("stream_status_transitions", 8_000),
    ],
)
def test_new_and_late_arriving_rows_avoid_full_history_scan(
    spark, configure, tmp_path, name, most_read
):
    configure("parquet.page.row.count.limit", 1_000)
    job = find_jobs()[name]
    output = str(tmp_path / "output")
    for table in {"appointment", *STREAMED_TABLES[name]}:
        add_file(tmp_path, table, "history", make_history_rows(table, range(40_000)))
    job(spark, str(tmp_path), output=output)
    for table in STREAMED_TABLES[name]:
        add_file(tmp_path, table, "news", make_history_rows(table, [79_999, 68_000]))
    with measured_work(spark) as metrics:
        job(spark, str(tmp_path), output=output)
    assert 0 < metrics.rows_read < most_read and metrics.rows_shuffled < 2_000
