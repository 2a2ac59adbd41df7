"""Test the standard reports on small inputs with hand-calculated expected results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ambulytics.reports.access import eligible_encounters, monthly_access
from ambulytics.reports.billing import audit_new_patient_codes
from ambulytics.reports.kpi import kpi_current, kpi_history
from ambulytics.reports.no_pcp import no_pcp_daily, no_pcp_patients
from ambulytics.reports.order_sets import ACTIVATION_KEYS, order_set_activations
from ambulytics.reports.patients import visits_by_year
from tests.compare import assert_rows_equal
from tests.made_up import make_calendar, day, make_df, make_visit

TODAY = day("2025-02-10")


def format_rows(report_df, *columns):
    """Format each row as a single string, so that comparisons also check decimal scale."""
    string_columns = [
        F.coalesce(F.col(name).cast("string"), F.lit("-")) for name in columns
    ]
    return [
        row[0] for row in report_df.select(F.concat_ws(" ", *string_columns)).collect()
    ]


def monthly_visits(spark, counts_by_month):
    rows = [
        make_visit(f"{month}-15")
        for month, count in counts_by_month.items()
        for _ in range(count)
    ]
    return make_df(spark, "appointment", rows)


@pytest.fixture
def four_years(spark):
    historical_counts = {
        "2021-07": 10,
        "2021-08": 30,
        "2022-07": 20,
        "2023-07": 15,
        "2023-08": 15,
    }
    return monthly_visits(spark, {**historical_counts, "2024-07": 6, "2024-09": 12})


def test_kpi_history_compares_months_year_over_year(four_years):
    history_df = kpi_history(four_years).orderBy("month_start")
    assert format_rows(history_df, "month_start", *history_df.columns[:7]) == [
        "2021-07-01 10 - - 40 3.333333 - 0.2500",
        "2021-08-01 30 - - 40 3.333333 - 0.7500",
        "2022-07-01 20 10 1.0000 20 1.666667 -0.5000 1.0000",
        "2023-07-01 15 20 -0.2500 30 2.500000 0.5000 0.5000",
        "2023-08-01 15 - - 30 2.500000 0.5000 0.5000",
    ]


def test_kpi_targets_cover_only_months_in_latest_history_year(four_years):
    current_df = kpi_current(four_years, kpi_history(four_years))
    assert format_rows(current_df, "month_start", *current_df.columns[2:]) == [
        "2024-07-01 0.583333 42.00 24.499986 2025 1 6 6 1 6.000000",
        "2024-08-01 0.625000 42.00 26.250000 - - - - - -",
    ]


def test_current_fiscal_year_and_growth_factor_are_configurable(four_years):
    history_df = kpi_history(four_years, years=1, current_fiscal_year=2024)
    current_df = kpi_current(
        four_years, history_df, Decimal("1.5"), current_fiscal_year=2024
    )
    columns = ("month_start", "fiscal_year_target", "visits")
    assert format_rows(current_df, *columns) == ["2023-07-01 30.00 15"]


def test_kpi_history_rounds_half_up_and_returns_null_on_variance_overflow(spark):
    appointment_df = monthly_visits(
        spark, {"2022-08": 1, "2023-07": 57, "2023-08": 743, "2024-07": 1}
    )
    history_df = (
        kpi_history(appointment_df).filter("fiscal_year = 2024").orderBy("month_start")
    )
    assert format_rows(
        history_df, "annualized_weighted_avg", "fiscal_year_variance"
    ) == [
        "0.0713 -",
        "0.9288 -",
    ]


def make_eligible_encounters(spark, bookings, charge_lines):
    charges = [
        {
            "pat_enc_csn_id": csn,
            "cpt_code": code,
            "orig_service_date": day(service_date),
        }
        for csn, code, service_date in charge_lines
    ]
    return eligible_encounters(
        make_df(spark, "appointment", bookings),
        make_df(spark, "charges", charges),
        make_df(spark, "dim_procedure"),
        make_df(spark, "dim_date", make_calendar("2024-01-01", "2024-12-31")),
    )


def test_any_new_patient_code_classifies_encounter_as_new(spark):
    charge_lines = [("1", code, "2024-03-05") for code in ("99213", "99204", "99203")]
    charge_lines += [("2", "00000", "2024-03-05"), ("3", "99203", "2021-12-31")]
    encounters_df = make_eligible_encounters(
        spark, [make_visit("2024-03-05", csn=csn) for csn in "123"], charge_lines
    )
    columns = (
        "pat_enc_csn_id",
        "patient_status",
        "cpt_code",
        "year_quarter",
        "year_month",
    )
    assert format_rows(encounters_df, *columns) == [
        "1 new_patient 99203 2024_Q1 2024_03"
    ]


@pytest.mark.parametrize(
    ("fill_zero", "february"),
    [(False, "2 - - - 2 - - - 3.5"), (True, "2 0 2 1.000 2 0 2 1.000 3.5")],
)
def test_monthly_access_with_empty_bucket(spark, fill_zero, february):
    cases = [("01", "99203", wait_days) for wait_days in ("1", "2", "10", "21", None)]
    cases += [("01", "99213", "99")] * 3
    cases += [("02", "99203", "3"), ("02", "99203", "4"), ("03", "99213", "1")]
    bookings = [
        make_visit(f"2024-{month}-10", csn=str(n), days_to_appt=wait_days)
        for n, (month, _, wait_days) in enumerate(cases)
    ]
    charge_lines = [
        (str(n), code, "2024-01-01") for n, (_, code, _) in enumerate(cases)
    ]
    report_df = monthly_access(
        make_eligible_encounters(spark, bookings, charge_lines), fill_zero
    )
    assert format_rows(report_df, *report_df.columns[2:]) == [
        "4 1 5 0.800 5 3 8 0.625 6.0",
        february,
    ]


def test_prior_visits_exclude_stale_rows_of_same_encounter(spark):
    dates_by_csn = {
        "new": ["2024-02-29", "2024-02-01", "2024-01-01"],
        "in time": ["2021-02-28"],
        "too old": ["2021-02-27"],
    }
    rows = [
        make_visit(date, csn=csn, provider_specialty="a")
        for csn in dates_by_csn
        for date in dates_by_csn[csn]
    ]
    encounters_df = make_eligible_encounters(
        spark, rows, [("new", "99203", "2024-02-29")]
    )
    audit_df = audit_new_patient_codes(
        encounters_df, make_df(spark, "appointment", rows)
    )
    assert format_rows(audit_df, "prior_visits", "last_prior_date") == ["1 2021-02-28"]


def test_no_pcp_cohort_tracks_pcp_assignment_and_days_on_roster(spark):
    pcp_visit_dates = {
        "same day": "02-05",
        "canceled": "02-07",
        "future": "03-01",
        "both": "02-07",
    }
    snapshot_dates = {"both": "2025-02-09", "stale": "2025-01-01"}
    registered_mrns = ["alone", "stale", *pcp_visit_dates]
    appointments = [
        make_visit("2025-02-05", mrn=mrn) for mrn in (*registered_mrns, "unregistered")
    ] + [
        make_visit(
            f"2025-{month_day}", mrn=mrn, pcp_prov_id="X", appt_status="Canceled"
        )
        for mrn, month_day in pcp_visit_dates.items()
    ]
    base_snapshot = {"cur_pcp_prov_id": "Y", "pcp_status": "has pcp"}
    snapshots = [
        {**base_snapshot, "pat_mrn_id": mrn, "pcp_report_date": day(date)}
        for mrn, date in snapshot_dates.items()
    ]
    cohort_df = no_pcp_patients(
        make_df(spark, "appointment", appointments),
        make_df(spark, "patient", [{"mrn": mrn} for mrn in registered_mrns]),
        make_df(spark, "pcp_snapshot", snapshots),
        make_df(spark, "nurse_only"),
        TODAY,
    )
    dim_date_df = make_df(spark, "dim_date", make_calendar("2025-01-01", "2025-03-31"))
    counts_df = (
        no_pcp_daily(cohort_df, dim_date_df, TODAY)
        .groupBy("mrn")
        .agg(F.count("*").alias("rows"), F.count("calendar_date").alias("days"))
    )
    columns = ("mrn", "pcp_prov_id", "pcp_update_date", "rows", "days")
    assert format_rows(cohort_df.join(counts_df, "mrn").orderBy("mrn"), *columns) == [
        "alone - - 6 6",
        "both Y 2025-02-07 3 3",
        "canceled X 2025-02-07 3 3",
        "future X 2025-03-01 6 6",
        "same day - - 6 6",
        "stale Y 2025-01-01 1 0",
    ]


def test_counts_only_orders_with_description_and_reported_type(spark):
    orders = [
        ("1", "Lab", "a"),
        ("1", "LAB ", "b"),
        ("1", "Imaging", None),
        ("2", "Nursing", "c"),
    ]
    columns = ("pat_enc_csn_id", "order_type", "order_description")
    orders_df = make_df(
        spark, "order_activations", [dict(zip(columns, order)) for order in orders]
    )
    assert_rows_equal(
        order_set_activations(orders_df).drop(*ACTIVATION_KEYS),
        [(0, 0, 2, 0, 0, 0, 0), (0,) * 7],
    )


@pytest.mark.parametrize(("all_providers", "in_2022"), [(False, 3), (True, 5)])
def test_visits_by_year(spark, all_providers, in_2022):
    provider_ids = ["100"] * 3 + ["123456 "] * 2 + ["1234567", None] * 4
    rows = [
        make_visit("2022-05-05", visit_prov_id=provider_id)
        for provider_id in provider_ids
    ]
    appointment_df = make_df(
        spark, "appointment", [*rows, make_visit("2025-01-05", mrn="later")]
    )
    assert_rows_equal(
        visits_by_year(appointment_df, all_providers=all_providers),
        [("p", None, in_2022, None, None), ("later", None, None, None, None)],
    )
