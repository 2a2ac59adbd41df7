"""Test business-day counts (Python and SQL APIs) and interval expansion."""

import random
from datetime import datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from ambulytics.operators.calendars import (
    business_days_between,
    expand_intervals,
    register_business_days,
)
from tests.compare import assert_rows_equal
from tests.made_up import make_calendar, day, make_df, parse_datetime

JANUARY = make_calendar(
    "2024-01-01", "2024-01-31", holidays=["2024-01-01", "2024-01-15"]
)

# (start, end, mode, expected count), evaluated against the January 2024 calendar.
EXAMPLE_CASES = [
    ("01-02", "01-05", "inc", 4),
    ("01-02", "01-05", None, 4),
    ("01-02", "01-05", "exc", 3),
    ("01-02", "01-05", "Exclusive", 3),
    ("01-02", "01-05", "bad", None),
    ("01-06", "01-07", "inc", 0),
    ("01-05", "01-05", "exc", None),
    ("01-05", "01-02", "inc", None),
    (None, "01-05", "inc", None),
    ("01-05", None, "inc", None),
    ("01-02 09:00", "01-05", "inc", 3),
    ("01-02", "01-05 09:00", "exc", 4),
    ("01-12", "01-16", "inc", 2),
    ("01-29", "02-15", "inc", 3),
]


@pytest.fixture(params=["python", "sql"])
def assert_counts(request, spark):
    def check_counts(calendar_rows, cases):
        dim_date = make_df(spark, "dim_date", calendar_rows)
        ranges_df = spark.createDataFrame(
            [case[:3] for case in cases],
            "a timestamp_ntz, b timestamp_ntz, mode string",
        )
        if request.param == "python":
            counts_df = business_days_between(
                ranges_df, dim_date, "a", "b", days=F.col("mode")
            )
        else:
            register_business_days(dim_date)
            counts_df = spark.sql(
                "SELECT *, business_days(a, b, mode) FROM {ranges}", ranges=ranges_df
            )
        assert_rows_equal(counts_df, cases)

    return check_counts


def test_counts_match_example_cases(assert_counts):
    cases = [
        (
            start and parse_datetime(f"2024-{start}"),
            end and parse_datetime(f"2024-{end}"),
            mode,
            count,
        )
        for start, end, mode, count in EXAMPLE_CASES
    ]
    assert_counts(JANUARY, cases)


def test_counts_match_brute_force_on_calendar_with_gaps(assert_counts):
    rng = random.Random(3)
    calendar_rows = [
        {**row, "isbusinessday": rng.choice([True, True, False, None])}
        for row in rng.sample(JANUARY, 20)
    ]
    flags = {
        datetime.combine(row["calendar_date"], time()): row["isbusinessday"]
        for row in calendar_rows
    }
    timestamps = [
        parse_datetime("2023-12-29") + timedelta(hours=12 * n) for n in range(76)
    ]
    cases = []
    for _ in range(1500):
        start, end, mode = (
            rng.choice(timestamps),
            rng.choice(timestamps),
            rng.choice(["inc", "exc"]),
        )
        flags_in_range = [
            flag
            for midnight, flag in flags.items()
            if flag is not None
            and start <= midnight <= end
            and (mode == "inc" or midnight < end)
        ]
        cases.append(
            (start, end, mode, sum(flags_in_range) if flags_in_range else None)
        )
    assert_counts(calendar_rows, cases)


def test_sql_function_accepts_dates_and_defaults_mode(spark):
    register_business_days(make_df(spark, "dim_date", JANUARY))
    assert (
        spark.sql("SELECT business_days(DATE '2024-01-02', DATE '2024-01-05')").first()[
            0
        ]
        == 4
    )


def test_interval_without_calendar_days_keeps_one_row(spark):
    calendar_with_gap = [row for row in JANUARY[:4] if row["calendar_date"].day != 3]
    intervals_df = spark.createDataFrame(
        [
            ("far", day("1900-01-01"), day("9999-12-31")),
            ("gap", day("2024-01-03"), day("2024-01-03")),
            ("reversed", day("2024-01-04"), day("2024-01-01")),
            ("open", day("2024-01-01"), None),
        ],
        "name string, a date, b date",
    )
    expanded_df = expand_intervals(
        intervals_df, make_df(spark, "dim_date", calendar_with_gap), "a", "b"
    )
    assert_rows_equal(
        expanded_df.select("name", F.dayofmonth("calendar_date")),
        [
            ("far", 1),
            ("far", 2),
            ("far", 4),
            ("gap", None),
            ("reversed", None),
            ("open", None),
        ],
    )
