"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from ambulytics import plain_sql
from ambulytics.clinic import filter_visit_charges
from ambulytics.operators.graphs import page_rank, trace_roots
from ambulytics.operators.skew import HOT_ROWS_SETTING
from ambulytics.plans.catalog import find_jobs
from ambulytics.plans.nightly import count_dependent_values, refresh_appointments
from ambulytics.plans.views import query_reports
from ambulytics.reports.access import get_billed_encounters
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_tables
from tests.compare import assert_matches_sql, get_physical_plan, fetch_sql_rows
from tests.made_up import make_calendar, make_df, make_visit
from tests.work import measured_work


@pytest.fixture
def plan_of(spark, sample_warehouse):
    return lambda name: get_physical_plan(find_jobs()[name](spark, sample_warehouse))


def find_shuffles(plan):
    return re.findall(r"Arguments: (?:hash|range)partitioning", plan)


@pytest.mark.parametrize(
    ("job", "count"),
    [
        ("business_days_between", 0),
        ("order_set_activations", 1),
        ("appointment_outcome_rates", 1),
        ("visits_by_year", 2),
    ],
)
def test_number_of_shuffles(plan_of, job, count):
    assert len(find_shuffles(plan_of(job))) == count


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("eligible_encounters", "GreaterThanOrEqual(orig_service_date,2022-01-01)"),
        ("visits_by_year", "GreaterThanOrEqual(appt_date,2021-01-01)"),
        ("no_pcp_patients", "GreaterThanOrEqual(appt_date,2022-02-01)"),
    ],
)
def test_date_filters_are_pushed_down(plan_of, job, pushed):
    assert pushed in plan_of(job)


def test_kpi_history_prunes_unused_columns(plan_of):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of("kpi_history"))
    assert {len(schema.split(",")) for schema in schemas} == {6}


@pytest.mark.parametrize(("job", "scans"), [("kpi_current", 1), ("no_pcp_patients", 2)])
def test_no_redundant_appointment_scans(spark, sample_warehouse, job, scans):
    result = find_jobs()[job](spark, sample_warehouse)
    result.collect()
    final_plan = get_physical_plan(result, "simple").partition("== Initial Plan ==")[0]
    assert (
        "Subquery" not in final_plan
        and final_plan.count("/appointment.parquet") == scans
    )


def test_registering_views_scans_no_tables(spark, sample_warehouse):
    with measured_work(spark) as metrics:
        query_reports(spark, sample_warehouse, "SELECT 1").collect()
    assert metrics.rows_read <= 1


def test_charges_use_hash_aggregation(spark, sample_warehouse):
    charges, procedures = read_tables(
        spark, sample_warehouse, "charges", "dim_procedure"
    )
    plan = get_physical_plan(
        get_billed_encounters(filter_visit_charges(charges), procedures), "simple"
    )
    assert (
        set(re.findall(r"\w*Aggregate", plan)) == {"HashAggregate"}
        and "Sort [pat_enc" not in plan
    )


def test_access_report_avoids_sort_aggregate_and_ranks_before_shuffle(plan_of):
    plan = plan_of("eligible_encounters")
    assert "SortAggregate" not in plan and "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(("limit", "is_filtered"), [("10m", False), (-1, True)])
def test_appointment_prefilter_applies_only_above_broadcast_threshold_and_preserves_results(
    spark, configure, tangled_warehouse, limit, is_filtered
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    encounters = find_jobs()["eligible_encounters"](spark, tangled_warehouse)
    assert ("Subquery" in get_physical_plan(encounters)) == is_filtered
    assert assert_matches_sql(
        encounters, tangled_warehouse, plain_sql.load_statement("eligible_encounters")
    )


def test_unbilled_appointments_are_neither_ranked_nor_shuffled(
    spark, configure, large_warehouse, monkeypatch
):
    # As in production, the dimension tables fit under the broadcast threshold but appointments do not.
    configure("spark.sql.autoBroadcastJoinThreshold", "256k")

    def count_shuffled_rows() -> int:
        encounters = find_jobs()["eligible_encounters"](spark, large_warehouse)
        with measured_work(spark) as metrics:
            assert_matches_sql(
                encounters,
                large_warehouse,
                plain_sql.load_statement("eligible_encounters"),
            )
        return metrics.rows_shuffled

    shuffled_with_filter = count_shuffled_rows()
    monkeypatch.setattr("ambulytics.reports.access.might_be_in", lambda *_: F.lit(True))
    unbilled_sql = (
        "FROM appointment ANTI JOIN {{eligible_encounters}} ON csn = pat_enc_csn_id"
    )
    ((n_unbilled,),) = fetch_sql_rows(
        large_warehouse, f"SELECT count(DISTINCT csn) {unbilled_sql}"
    )
    assert count_shuffled_rows() - shuffled_with_filter > 0.9 * n_unbilled


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of("top_orders_per_protocol")


@pytest.mark.parametrize(
    "job", ["monthly_access", "no_pcp_daily", "business_days_between"]
)
def test_no_broadcast_when_auto_broadcast_is_disabled(plan_of, configure, job):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in plan_of(job)


@pytest.mark.parametrize("job", ["feed_file_validation", "feed_column_changes"])
def test_wide_row_codegen_stays_under_jit_method_size_limit(
    spark, configure, sample_warehouse, job
):
    configure("spark.sql.adaptive.enabled", False)
    code = get_physical_plan(find_jobs()[job](spark, sample_warehouse), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.fixture
def unaided(configure):
    """Disable broadcast joins and AQE so that the job must handle key skew itself."""
    configure(HOT_ROWS_SETTING, 500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)


@pytest.mark.usefixtures("unaided")
def test_hub_node_edges_are_spread_across_tasks(spark):
    nodes = spark.range(30_001, numPartitions=16).toDF("node")
    edges = nodes.filter("node > 0").selectExpr(
        "0L AS source", "node AS target", "1 AS weight"
    )
    with measured_work(spark) as metrics:
        page_rank(nodes, edges)
        trace_roots(edges.selectExpr("target AS node", "source AS parent"))
    assert 0 < metrics.most_shuffled_to_one_task < 15_000


@pytest.mark.usefixtures("unaided")
def test_landing_rows_of_hot_encounter_or_provider_are_spread_across_tasks(spark):
    hot_keys = {"csn": "1", "department_name": "North", "visit_prov_id": "100"}
    appointment = make_df(spark, "appointment", [make_visit("2024-01-05", **hot_keys)])
    appt_time = F.expr("TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 300))")
    landing = spark.range(30_000, numPartitions=16).select(
        appt_time.alias("appt_time"),
        *[F.lit(value).alias(name) for name, value in hot_keys.items()],
    )
    landing = landing.unionByName(
        make_df(spark, "appointment_raw"), allowMissingColumns=True
    )
    dim_date = make_df(spark, "dim_date", make_calendar("2024-01-01", "2024-12-31"))
    with measured_work(spark) as metrics:
        materialize(
            refresh_appointments(
                appointment, landing, dim_date, count_dependent_values(appointment)
            )
        )
    assert (
        metrics.rows_written == 30_000
        and 0 < metrics.most_shuffled_to_one_task < 15_000
    )
