"""Test business rule edge cases for additional jobs against hand-calculated expected results."""

from decimal import Decimal

import pytest

from ambulytics.plans import star_schema
from ambulytics.plans.catalog import find_jobs
from ambulytics.sources.releases import Releases
from tests.compare import assert_rows_equal
from tests.made_up import (
    make_calendar,
    day,
    make_feed_file,
    line,
    parse_datetime,
    make_visit,
    write_warehouse,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: find_jobs()[job_name](
        spark, write_warehouse(tmp_path, **tables)
    )


def booking(at, minutes=30, **columns):
    return make_visit(
        at[:10], appt_time=parse_datetime(at), appt_length=str(minutes), **columns
    )


def slots(*start_times, minutes=30):
    base_slot = {"prov_id": "100", "slot_minutes": minutes, "prc_name": "NEW"}
    return [
        {**base_slot, "slot_id": n, "slot_start": parse_datetime(start)}
        for n, start in enumerate(start_times)
    ]


def test_total_visits_are_summed_across_clinicians(run):
    rows = [
        make_visit("2022-03-01", visit_prov_id=prov_id)
        for prov_id in ("100", "100", "101", "9000001")
    ]
    rows += [make_visit("2020-12-31"), make_visit("2025-01-02", mrn="later")]
    expected = [("p", None, 3, None, None), ("later", None, None, None, None)]
    assert_rows_equal(run("total_visits_by_year", appointment=rows), expected)


def test_each_rule_violation_is_counted_once(run):
    rows = [
        make_visit("2025-02-03", appt_made_date=day("2025-02-03"), days_to_appt=" "),
        make_visit("2025-02-03", appt_made_date=day("2025-02-04"), days_to_appt="1"),
        make_visit(
            "2025-02-03", csn=None, days_to_appt="7.0", month_start=day("2025-01-01")
        ),
        make_visit(
            "2025-02-09",
            appt_status="scheduled ",
            appt_time=parse_datetime("2025-02-10"),
        ),
        make_visit("2025-02-10", appt_status="Scheduled"),
    ]
    violations_df = run("appointment_rule_violations", appointment=rows).filter(
        "violations > 0"
    )
    rules = (
        """booked_after_visit lead_time_disagrees no_encounter_id lead_time_unreadable
        periods_disagree past_but_scheduled time_on_other_day""".split()
    )
    assert_rows_equal(
        violations_df.select("rule", "violation_share"), [(rule, 0.2) for rule in rules]
    )


def test_nurse_only_audit_flags_false_positives_and_false_negatives(run):
    visits = [
        ("right", "9000001"),
        ("wrong", "9000001"),
        ("wrong", "123456 "),
        ("missing", "9000001"),
    ]
    rows = [
        make_visit("2024-05-06", mrn=mrn, visit_prov_id=prov_id)
        for mrn, prov_id in [*visits, ("other", "100")]
    ]
    rows.append(make_visit("2024-05-07", mrn="right", appt_status="No Show"))
    nurse_only_rows = [{"mrn": mrn} for mrn in ("right", "wrong", "wrong", None)]
    audit_df = run(
        "nurse_only_audit", appointment=rows, nurse_only=nurse_only_rows
    ).drop("last_visit")
    assert_rows_equal(
        audit_df, [("wrong", 1, 1, "saw_clinician"), ("missing", 1, 0, "unlisted")]
    )


def test_missed_visit_is_reported_only_with_nonzero_balance(run):
    statuses = [("1", "No Show"), ("2", "Canceled"), ("3", "Canceled"), ("3", None)]
    rows = [
        make_visit("2024-05-06", csn=csn, appt_status=status)
        for csn, status in statuses
    ]
    charge_lines = [
        (1, "1", 80),
        (1, "1", 80),
        (2, "2", 80),
        (3, "2", -80),
        (4, "3", 80),
    ]
    charges = [
        dict(tx_id=n, pat_enc_csn_id=csn, amount=amount, cpt_code="99213")
        for n, csn, amount in charge_lines
    ]
    missed_visits_df = run(
        "charges_on_missed_visits", appointment=rows, charges=charges
    )
    assert_rows_equal(
        missed_visits_df, [("1", day("2024-05-06"), 1, Decimal("80.00"), True)]
    )


def test_version_uptake_reports_monthly_encounter_share_and_version_age(run):
    orders = [
        ("old", "1", "2023-12-31"),
        ("old", "2", "2024-02-01"),
        ("old", "2", "2024-02-02"),
    ]
    orders += [("new", csn, "2024-02-29") for csn in "345"]
    rows = [
        dict(
            protocol_name="P",
            smartset_id=version,
            pat_enc_csn_id=csn,
            order_date=day(order_date),
        )
        for version, csn, order_date in orders
    ]
    uptake_df = run("order_set_version_uptake", order_activations=rows).drop(
        "protocol_name", "month_start"
    )
    assert_rows_equal(
        uptake_df, [("old", 1, 1.0, 0), ("old", 1, 0.25, 2), ("new", 3, 0.75, 0)]
    )


def test_extract_staleness_is_checked_against_raw_table_and_earlier_files(run):
    def make_extract(drop_date, **import_dates):
        return make_feed_file(
            drop_date,
            [line(csn, data_import_date=date) for csn, date in import_dates.items()],
        )

    feed = make_extract("2025-02-11", a="2025-02-05", b="2025-02-11")
    feed += make_extract("2025-02-12", a="2025-02-04", b="2025-02-08", c="2020-01-01")
    existing_rows = [{"csn": "a", "data_import_date": day("2025-02-05")}]
    stale_df = run(
        "feed_stale_extracts", appointment_feed=feed, appointment_raw=existing_rows
    )
    assert_rows_equal(stale_df.drop("drop_date", "file_name"), [(2, 0, 0), (3, 2, 3)])


def test_backfill_uses_three_year_lookback_excluding_as_of_date(run):
    rows = [
        make_visit("2021-02-01", mrn="a"),
        make_visit("2024-01-01", mrn="b"),
        make_visit("2024-01-01", mrn="x"),
    ]
    rows += [
        make_visit(date, mrn="b", pcp_prov_id="7")
        for date in ("2024-01-01", "2024-02-01")
    ]
    counts_df = run(
        "no_pcp_cohort_backfill",
        appointment=rows,
        patient=[{"mrn": mrn} for mrn in "ab"],
    )
    assert_rows_equal(
        counts_df.filter("as_of BETWEEN '2024-01-01' AND '2024-03-01'"),
        [
            (day("2024-01-01"), 1, 0, 1),
            (day("2024-02-01"), 2, 0, 2),
            (day("2024-03-01"), 1, 1, 0),
        ],
    )


def test_patient_lapses_after_36_months_without_visit(run):
    rows = [make_visit("2021-06-30", mrn=mrn) for mrn in "aabc"]
    rows += [make_visit("2024-06-01", mrn="b"), make_visit("2024-07-01", mrn="c")]
    active_df = run("active_patients_rolling", appointment=rows).drop(
        "dept_specialty_name"
    )
    assert_rows_equal(
        active_df.filter("joined + lapsed + seen_patients > 0"),
        [
            (day("2021-06-01"), 3, 3, 3, 0),
            (day("2024-06-01"), 1, 1, 0, 2),
            (day("2024-07-01"), 1, 2, 1, 0),
        ],
    )


def test_backlog_includes_booking_date_and_excludes_visit_or_cancellation_date(run):
    common_fields = {"appt_made_date": day("2025-01-01")}
    rows = [
        make_visit("2025-01-13", **common_fields),
        make_visit("2025-01-01", **common_fields),
        make_visit(
            "2025-03-01",
            appt_made_date=day("2025-01-11"),
            appt_canc_dttm=parse_datetime("2025-01-12 23:00"),
        ),
    ]
    backlog_df = run("booking_backlog_daily", appointment=rows).drop(
        "dept_specialty_name"
    )
    expected = [(day(f"2025-01-{n + 1:02d}"), 1, float(n), 0) for n in range(10)]
    assert_rows_equal(
        backlog_df,
        [*expected, (day("2025-01-11"), 2, 5.0, 0), (day("2025-01-12"), 1, 11.0, 1)],
    )


def test_rollup_distinguishes_null_names_from_subtotals(run):
    visits = [("p", "North"), ("p", None), (None, None), ("q", None)]
    rows = [
        make_visit("2024-01-05", mrn=mrn, subdivision_name="s", department_name=dept)
        for mrn, dept in visits
    ]
    assert_rows_equal(
        run("volume_org_rollup", appointment=rows).drop("fiscal_year"),
        [
            (0, None, None, None, 4, 2, None),
            (1, "s", None, None, 4, 2, 1.0),
            (2, "s", None, None, 4, 2, 1.0),
            (3, "s", None, None, 3, 2, 0.75),
            (3, "s", None, "North", 1, 1, 0.25),
        ],
    )


def test_backtest_averages_monthly_weights_over_years_with_data(run):
    counts_by_month = {
        "2022-01": 10,
        "2022-02": 30,
        "2023-01": 20,
        "2024-01": 25,
        "2025-01": 1,
    }
    rows = [
        make_visit(f"{month}-15")
        for month, count in counts_by_month.items()
        for _ in range(count)
    ]
    # Absolute errors are 9.5 and 31.5 for 2023, and 1.25 and 31.5 for 2024 (weights 0.625 and 0.75).
    assert_rows_equal(
        run("kpi_target_backtest", appointment=rows).drop("dept_specialty_name"),
        [(2023, 1, 42.0, 20, 2.05), (2024, 2, 42.0, 25, 1.31)],
    )


def test_back_to_back_bookings_do_not_overlap(run):
    intervals = [
        ("09:00", 30),
        ("09:30", 60),
        ("09:40", 10),
        ("10:20", 20),
        ("23:50", 30),
    ]
    rows = [
        booking(f"2024-05-06 {start}", minutes, csn=start)
        for start, minutes in intervals
    ] * 2
    rows += [
        booking("2024-05-07 00:00"),
        booking("2024-05-06 09:00", appt_status="Canceled"),
    ]
    assert_rows_equal(
        run("provider_double_booking", appointment=rows).drop("visit_prov_id"),
        [(day("2024-05-06"), 5, 150, 130.0, 3), (day("2024-05-07"), 1, 30, 30.0, 0)],
    )


def test_slot_is_unavailable_from_day_after_booking_through_cancellation_date(run):
    slot_rows = slots(
        "2025-02-04 09:00", *[f"2025-02-{n} 09:00" for n in (11, 12, 13, 13)]
    )
    booking_dates = {
        "appt_made_date": day("2025-02-05"),
        "appt_canc_dttm": parse_datetime("2025-02-07 08:00"),
    }
    rows = [
        booking("2025-02-12 09:29", appt_status="Canceled", **booking_dates),
        booking("2025-02-11 09:30"),
    ]
    wait_times_df = run(
        "third_next_available", provider_slot=slot_rows, appointment=rows
    )
    assert_rows_equal(
        wait_times_df.selectExpr("day(measure_date)", "days_to_third"),
        [(4, 8), (5, 8), (6, None), (7, None), (10, 3)],
    )


def test_slot_utilization_assigns_each_minute_to_one_outcome_and_month(run):
    slot_rows = slots("2024-01-31 23:00", "2024-01-31 23:30", minutes=60)
    rows = [
        booking("2024-01-31 22:50", 20),
        booking("2024-01-31 23:00", 30, appt_status="No Show"),
        booking("2024-01-31 23:40", "n/a", appt_status=None),
        booking("2024-02-01 00:00", appt_status="Canceled"),
    ]
    assert_rows_equal(
        run("slot_utilization", provider_slot=slot_rows, appointment=rows).drop(
            "prov_id"
        ),
        [
            (day("2024-01-01"), 60.0, 10.0, 20.0, 1.0, 29.0, 10.0, 31 / 60),
            (day("2024-02-01"), 30.0, 0.0, 0.0, 0.0, 30.0, 0.0, 0.0),
        ],
    )


def test_slot_offers_prioritize_oldest_bookings_and_require_earlier_date(run):
    slot_rows = slots(
        "2025-02-11 09:10", "2025-02-11 09:00", "2025-02-14 09:00", "2025-02-15 09:00"
    )
    common_fields = {"appt_status": "Scheduled", "prc_name": "new "}
    rows = [
        booking(
            f"2025-02-{visit_day} 15:00",
            csn=str(n),
            appt_made_date=day(f"2025-01-0{n}"),
            **common_fields,
        )
        for n, visit_day in enumerate([20, 14, 15, 15, 28, 28], start=1)
    ]
    offers_df = run("earlier_slot_offers", provider_slot=slot_rows, appointment=rows)
    assert_rows_equal(
        offers_df.select("csn", "slot_id", "days_gained"),
        [("1", 0, 9), ("3", 2, 1), ("5", 3, 13), *[(csn, None, None) for csn in "246"]],
    )


@pytest.mark.usefixtures("any_key_size")
def test_reversals_match_prior_charges_in_fifo_order(run):
    base_charge = {
        "pat_enc_csn_id": "1",
        "cpt_code": "99213",
        "orig_service_date": day("2024-05-01"),
    }
    charges = [
        {
            **base_charge,
            "tx_id": n,
            "amount": amount,
            "post_date": day(f"2024-05-0{n}") if n < 7 else None,
        }
        for n, amount in enumerate([-5, 5, 5, -5, -5, -5, 5, -5, 5], start=1)
    ]
    matched_df = run("charge_reversal_matching", charges=charges + charges[:2])
    assert_rows_equal(
        matched_df.select("tx_id", "line_state", "partner_tx_id", "days_to_reversal"),
        [
            *[
                (1, "unmatched", None, None),
                (6, "unmatched", None, None),
                (9, "standing", None, None),
            ],
            *[(2, "reversed", 4, 2), (3, "reversed", 5, 2), (7, "reversed", 8, None)],
            *[(4, "reversal", 2, 2), (5, "reversal", 3, 2), (8, "reversal", 7, None)],
        ],
    )


def test_missed_loads_are_reported_from_first_load_through_today(run):
    loads = [
        ("a_20250101.txt", 6),
        ("a_20250102.txt", 8),
        ("a_1.txt", 9),
        ("a_1.txt", 12),
    ]
    log_rows = [
        {"file_name": name, "import_date": day(f"2025-02-{n:02d}")} for name, n in loads
    ]
    landing_rows = [{"data_import_date": day("2025-02-07")}] * 2
    missed_loads_df = run(
        "missed_load_days", etl_file_log=log_rows * 2, appointment_raw=landing_rows
    )
    assert_rows_equal(
        missed_loads_df.selectExpr(
            "feed", "day(missed_date)", "day(next_load_date)", "landing_rows"
        ),
        [("a", 7, 8, 2), ("a", 9, None, 0), ("a", 10, None, 0), ("a_1.txt", 10, 12, 0)],
    )


def test_star_schema_is_not_published_when_reconciliation_fails(spark, tmp_path):
    duplicate_providers = [{"prov_id": "100"}] * 2
    warehouse = write_warehouse(
        tmp_path,
        appointment=[make_visit("2024-05-06")],
        dim_provider=duplicate_providers,
    )
    with pytest.raises(star_schema.ReconciliationError):
        star_schema.run_encounter_star_schema(spark, warehouse, warehouse)
    assert Releases.open(spark, warehouse, "star_schema").last_number() == 0


def test_slot_template_comparison_skips_holidays(run):
    monday_starts = ["2024-01-08 09:00"] * 2 + [
        "2024-01-15 07:00",
        "2024-01-22 09:00",
        "2024-01-29 09:00",
    ]
    changes_df = run(
        "slot_template_changes",
        dim_date=make_calendar("2024-01-08", "2024-02-11", holidays=["2024-01-15"]),
        provider_slot=slots(*monday_starts, "2024-01-29 10:00", "2024-01-30 10:00"),
    )
    assert_rows_equal(
        changes_df.drop("prov_id", "mean_wait", "previous_mean_wait"),
        [(day("2024-01-29"), 2, 2, 0, 1, 60), (day("2024-02-05"), 2, 0, 3, 0, -90)],
    )


def test_slot_template_comparison_ignores_duplicate_and_incomplete_slots(run):
    unchanged_slots = slots("2024-01-08 09:00", "2024-01-15 09:00")
    incomplete_slots = [
        {**unchanged_slots[1], column: None}
        for column in ("prov_id", "slot_start", "slot_minutes")
    ]
    lengthened_slots = slots("2024-01-08 10:00") + slots("2024-01-15 10:00", minutes=45)
    changes_df = run(
        "slot_template_changes",
        dim_date=make_calendar("2024-01-08", "2024-01-21"),
        provider_slot=[
            *unchanged_slots,
            unchanged_slots[0],
            *incomplete_slots,
            *lengthened_slots * 3,
        ],
    )
    assert_rows_equal(
        changes_df.drop("prov_id", "mean_wait", "previous_mean_wait"),
        [(day("2024-01-15"), 1, 1, 1, 1, 15)],
    )


def test_visit_levels_are_compared_with_unreversed_peer_charges(run):
    charge_lines = [("1", "99215", 100), ("1", "99211", 40), ("1", "99211 ", -40)]
    charge_lines += [("2", "99212", 50), ("2", "99214", 80)]
    common_fields = {"orig_service_date": day("2024-03-01")}
    profile_df = run(
        "visit_level_coding_profile",
        appointment=[
            make_visit("2024-03-01", csn=csn, visit_prov_id=f"10{csn}") for csn in "12"
        ],
        dim_provider=[
            {"prov_id": f"10{csn}", "provider_specialty": "Eyes"} for csn in "12"
        ],
        charges=[
            {
                "tx_id": n,
                "pat_enc_csn_id": csn,
                "cpt_code": code,
                "amount": amount,
                **common_fields,
            }
            for n, (csn, code, amount) in enumerate(charge_lines)
        ],
    )
    assert_rows_equal(
        profile_df.select(
            "prov_id", "mean_level", "peer_lines", "peer_mean_level", "z_score"
        ),
        [("101", 5.0, 2, 3.0, 2.0), ("102", 3.0, 1, 5.0, None)],
    )


def test_pcp_assignment_falls_back_to_next_candidate_when_clinician_is_at_capacity(run):
    providers_by_mrn = {
        "a": ["100"] * 3,
        "b": ["100"] * 3,
        "c": ["100", "100", "101"],
        "d": ["100"],
        "e": ["9000001"],
    }
    proposals_df = run(
        "pcp_assignment_proposals",
        patient=[{"mrn": mrn} for mrn in providers_by_mrn],
        dim_provider=[{"prov_id": provider} for provider in ("100", "101", "9000001")],
        appointment=[
            make_visit(f"2024-03-0{n}", mrn=mrn, visit_prov_id=provider)
            for mrn, providers in providers_by_mrn.items()
            for n, provider in enumerate(providers, 1)
        ],
    )
    assert_rows_equal(
        proposals_df.selectExpr("mrn", "coalesce(prov_id, outcome)"),
        zip(providers_by_mrn, ["100", "100", "101", "providers_full", "no_candidate"]),
    )
