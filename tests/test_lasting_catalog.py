"""Test that persistent catalog views match the reports and work in a new session without setup."""

import pytest
from ambulytics.clinic import EXTRACT_DATE
from ambulytics.plans.lasting import publish_catalog
from ambulytics.plans.nightly import run_nightly_refresh
from tests.compare import assert_matches_sql, get_physical_plan
from tests.made_up import (
    write_deliveries,
    make_feed_file,
    line,
    make_visit,
    write_warehouse,
)


@pytest.fixture(scope="module")
def other_session(spark, tangled_warehouse):
    for _ in range(2):
        publish_catalog(spark, tangled_warehouse, EXTRACT_DATE, "tangled")
    return spark.newSession()


def test_encounter_view_avoids_sort_aggregate_and_ranks_before_shuffle(other_session):
    plan = get_physical_plan(other_session.table("tangled.eligible_encounters"))
    assert "SortAggregate" not in plan and "row_number(), 1, Partial" in plan


def test_catalog_definitions_reflect_source_table_updates(spark, tmp_path):
    warehouse = write_warehouse(
        tmp_path / "warehouse", appointment=[make_visit("2024-03-01")]
    )
    publish_catalog(spark, warehouse, database="changing")
    reader_session = spark.newSession()

    def get_visit_count() -> int:
        return reader_session.table("changing.visits_by_year").first().year_2024

    business_days_expr = (
        "changing.business_days(DATE '2024-03-01', DATE '2024-03-05', 'exc')"
    )
    assert reader_session.sql(f"SELECT {business_days_expr}").first()[0] == 2
    assert get_visit_count() == 1
    write_warehouse(tmp_path / "warehouse", appointment=[make_visit("2024-03-01")] * 2)
    assert get_visit_count() == 2
    visit_fields = {
        "mrn": "p",
        "visit_prov_id": "100",
        "appt_time": "2024-08-09 10:00:00",
    }
    feed = make_feed_file(
        "2025-02-11", [line("2", appt_status="Completed", **visit_fields)]
    )
    run_nightly_refresh(
        spark, warehouse, write_deliveries(tmp_path / "drop", feed), output=warehouse
    )
    assert get_visit_count() == 3
