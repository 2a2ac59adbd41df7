"""Test the nightly refresh's read volume and its imputation of columns missing from the feed."""

from dataclasses import replace

import pytest

from ambulytics.ingest.load import LandingZone
from ambulytics.plans.nightly import (
    count_dependent_values,
    refresh_appointments,
    refresh_reports,
)
from ambulytics.sources.releases import Releases
from tests.compare import assert_rows_equal
from tests.made_up import make_calendar, make_df, make_visit, write_warehouse
from tests.work import measured_work


def test_rebuild_does_not_rescan_tables_per_lookup_key(spark, tmp_path):
    extract = [make_visit("2024-07-05", csn=f"old {n}") for n in range(10_000)]
    warehouse = write_warehouse(tmp_path / "warehouse", appointment=extract)
    output = str(tmp_path / "out")
    landing_keys = spark.range(10_000).selectExpr("string(id) AS csn")
    landing = make_df(spark, "appointment_raw").unionByName(
        landing_keys, allowMissingColumns=True
    )
    zone = replace(LandingZone.open(spark, warehouse, output), initial_landing=landing)
    reports = Releases.open(spark, output, "reporting")
    with measured_work(spark) as metrics:
        refresh_reports(warehouse, zone, reports)
    assert metrics.rows_read < 9 * 10_000
    assert reports.latest("appointment").count() == 20_000


@pytest.mark.usefixtures("any_key_size")
def test_mode_imputation_counts_duplicates_and_skips_null_keys_and_incomplete_rows(
    spark,
):
    columns = (
        "csn",
        "rescheduled_from_csn",
        "department_name",
        "activity_name",
        "subdivision_name",
    )
    rows = [("1", "a", "North", "usual", "s")] * 2 + [("1", "b", "North", "worn", "s")]
    rows += [("1", None, "North", "incomplete", None)] * 3 + [
        (None, "c", None, "keyless", "s")
    ] * 3
    appointment = make_df(
        spark, "appointment", [dict(zip(columns, row)) for row in rows]
    )
    landing_rows = [{"csn": "1", "department_name": "North"}] * 3
    landing_rows += [{"csn": "North"}, {"department_name": "North"}]
    refreshed = refresh_appointments(
        appointment,
        make_df(spark, "appointment_raw", landing_rows),
        make_df(spark, "dim_date", make_calendar("2024-01-01", "2024-01-02")),
        count_dependent_values(appointment, stored=True),
    )
    assert_rows_equal(
        refreshed.select(*columns),
        [rows[0], rows[-1]] * 3 + [("North", None, None, None, None)],
    )
