"""Test that partitioning appointments by fiscal year gives the same results while scanning fewer rows."""

import pytest

from ambulytics import plain_sql
from ambulytics.plans.catalog import find_jobs
from ambulytics.plans.lasting import publish_catalog
from ambulytics.plans.nightly import run_nightly_refresh
from ambulytics.reports.kpi import kpi_history, run_kpi_current
from ambulytics.sources.warehouse import read_table
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.made_up import add_file, write_deliveries, make_df, generate_random_tables
from tests.work import measured_work

TABLES = generate_random_tables(seed=1)


@pytest.fixture
def by_year(spark, tmp_path):
    for name in TABLES.keys() - {"appointment"}:
        add_file(tmp_path, name, "all", TABLES[name])
    appointment = make_df(spark, "appointment", TABLES["appointment"]).coalesce(1)
    appointment.write.partitionBy("fiscal_year").parquet(
        str(tmp_path / "appointment.parquet")
    )
    empty_partition = str(tmp_path / "appointment.parquet" / "fiscal_year=2031")
    appointment.drop("fiscal_year").limit(0).write.parquet(empty_partition)
    return str(tmp_path)


def count_reported_rows(spark, warehouse):
    appointment = read_table(spark, warehouse, "appointment")
    latest_year = appointment.groupBy().max("fiscal_year").first()[0]
    assert not appointment.filter(f"fiscal_year < {latest_year - 3}").isEmpty()
    return appointment.filter(f"fiscal_year >= {latest_year - 3}").count()


@pytest.mark.parametrize("job", ["kpi_history", "kpi_current"])
def test_volume_reports_prune_older_partitions(spark, tangled_warehouse, by_year, job):
    report = find_jobs()[job](spark, by_year)
    with measured_work(spark) as metrics:
        assert_matches_sql(report, tangled_warehouse, plain_sql.load_statement(job))
    assert metrics.rows_read == count_reported_rows(spark, by_year)


def test_partition_pruning_applies_after_nightly_refresh(
    spark, tangled_warehouse, by_year, tmp_path
):
    drop_folder = write_deliveries(tmp_path / "drop", TABLES["appointment_feed"])
    refreshed = run_nightly_refresh(spark, by_year, drop_folder, output=by_year)
    assert_matches_sql(
        refreshed, tangled_warehouse, plain_sql.load_statement("refreshed_kpi_current")
    )
    expected = refreshed.collect()
    with measured_work(spark) as metrics:
        assert_rows_equal(run_kpi_current(spark, by_year), expected)
    assert metrics.rows_read == count_reported_rows(spark, by_year)


def test_catalog_history_scans_older_partitions_only_to_find_latest_year(
    spark, tangled_warehouse, by_year
):
    publish_catalog(spark, by_year, database="by_year")
    history = spark.table("by_year.kpi_history")
    assert "ReadSchema: struct<>" in get_physical_plan(history)
    with measured_work(spark) as metrics:
        assert_matches_sql(
            history, tangled_warehouse, plain_sql.load_statement("kpi_history")
        )
    assert metrics.rows_read == len(TABLES["appointment"]) + count_reported_rows(
        spark, by_year
    )


@pytest.mark.parametrize(
    "job", ["stream_monthly_visit_counts", "lasting_report_catalog"]
)
def test_streams_and_catalog_discover_partition_column(
    spark, tangled_warehouse, by_year, job
):
    assert_matches_sql(
        find_jobs()[job](spark, by_year),
        tangled_warehouse,
        plain_sql.load_statement(job),
    )


def test_explicit_fiscal_year_is_pushed_down_to_unpartitioned_scan(
    spark, sample_warehouse
):
    history = kpi_history(
        read_table(spark, sample_warehouse, "appointment"), current_fiscal_year=2024
    )
    assert (
        "GreaterThanOrEqual(fiscal_year,2021), LessThanOrEqual(fiscal_year,2023)"
        in get_physical_plan(history)
    )
