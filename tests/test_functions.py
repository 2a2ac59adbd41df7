"""Edge-case tests for the text, number and date column expressions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ambulytics.functions import dates, numbers, text
from tests.made_up import day, parse_datetime


@pytest.fixture
def evaluate(spark):
    """Return a helper asserting that an expression on column ``x`` maps each input to its expected value."""

    def assert_results(expression, data_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {data_type}"
        )
        assert dict(input_df.select("x", expression).collect()) == cases

    return assert_results


def test_whole_number(evaluate):
    valid_cases = {
        "7": 7,
        " +007 ": 7,
        "-3": -3,
        "": 0,
        "  ": 0,
        "999999999": 999_999_999,
    }
    invalid_cases = dict.fromkeys(
        ["7.0", "n/a", "1234567890", "1 2", "7\n", "\t7", "٣", "-", None]
    )
    evaluate(text.whole_number("x"), "string", {**valid_cases, **invalid_cases})


def test_parse_null_literal(evaluate):
    null_cases = dict.fromkeys(["NULL", "null", "Null  ", None])
    unchanged_cases = {
        value: value for value in (" NULL", "NULLS", "null\t", "", "nuñ")
    }
    evaluate(text.parse_null_literal("x"), "string", {**null_cases, **unchanged_cases})


@pytest.mark.parametrize(
    ("options", "cases"),
    [
        (
            {},
            {
                "120.0": "120",
                "10.05": "105",
                "1.0.0": "1",
                "1..00": "1.0",
                "1x0": "1x0",
            },
        ),
        ({"passes": 2}, {"1..00": "1", "1...000": "1.0", None: None}),
        ({"suffix_only": True}, {"120.0": "120", "10.05": "10.05", "1.0.0": "1.0"}),
    ],
)
def test_strip_float_artifact(evaluate, options, cases):
    evaluate(text.strip_float_artifact("x", **options), "string", cases)


def test_is_missing_never_returns_null(evaluate):
    cases = {None: True, "none ": True, "NONE": True, " none": False}
    evaluate(text.is_missing("x", ["None"]), "string", cases)


def test_ratios_round_away_from_zero_and_never_raise(evaluate):
    cases = {800: Decimal("0.0713"), -800: Decimal("-0.0713"), 0: None, None: None}
    evaluate(numbers.ratio(F.lit(57), "x", "decimal(6,4)"), "long", cases)
    evaluate(
        numbers.relative_change("x", F.lit(1), "decimal(6,4)"),
        "long",
        {100: 99, 101: None},
    )


@pytest.mark.parametrize(("today", "age"), [("2023-02-28", 22), ("2023-03-01", 23)])
def test_age_increments_on_march_first_for_leap_day_birthday(evaluate, today, age):
    evaluate(
        dates.age_years("x", day(today)), "date", {day("2000-02-29"): age, None: None}
    )


def test_month_difference_counts_boundaries_and_month_number_round_trips(evaluate):
    cases = {day("2024-02-01"): 1, day("2024-01-01"): 0, day("2022-12-31"): -13}
    evaluate(
        dates.month_boundaries_between(F.lit(day("2024-01-31")), "x"), "date", cases
    )
    round_trip = dates.month_from_number(dates.month_number("x"))
    evaluate(round_trip, "date", {day("1925-12-31"): day("1925-12-01")})


def test_wall_clock_seconds_ignore_daylight_saving(evaluate):
    before_dst_start = F.lit("2024-03-10 01:30:00").cast("timestamp_ntz")
    cases = {parse_datetime("2024-03-10 03:30:00.000001"): Decimal("7200.000001")}
    evaluate(
        dates.wall_clock_seconds_between(before_dst_start, "x"), "timestamp_ntz", cases
    )
