"""Test that sketches and the audit sample stay within their documented error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ambulytics.reports import estimates
from ambulytics.reports.access import run_eligible_encounters
from ambulytics.reports.billing import sample_encounters_for_audit
from tests.compare import assert_rows_equal, fetch_sql_rows


@pytest.fixture(params=["large_warehouse", "tangled_warehouse", "empty_warehouse"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def test_distinct_patients(spark, warehouse):
    exact_rows = fetch_sql_rows(
        warehouse,
        """SELECT dept_specialty_name AS s, fiscal_year AS y, month_start AS m, count(*),
                  count(DISTINCT mrn)
           FROM {{completed_visits}}
           WHERE mrn IS NOT NULL AND s IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL
           GROUP BY ROLLUP (s, y, m) HAVING count(*) > 0""",
    )
    actual = estimates.run_approx_distinct_patients(spark, warehouse).collect()
    patient_counts = {row[:4]: row[4] for row in exact_rows}
    assert Counter(row[1:5] for row in actual) == Counter(patient_counts.keys())
    for row in actual:
        assert row.grain == ["month", "year", "specialty", "all"][row[1:4].count(None)]
        assert row.patients_estimate == pytest.approx(
            patient_counts[row[1:5]], rel=0.05, abs=2
        )


def test_chart_closure_percentiles(spark, warehouse):
    delays = defaultdict(list)
    for center, delay in fetch_sql_rows(
        warehouse,
        """SELECT if(lower(rtrim(center_name, ' ')) = 'null', NULL, center_name),
                  (epoch_us(enc_close_date) - epoch_us(visit_end_dttm)) // 1000000
           FROM appointment_raw WHERE enc_close_date >= visit_end_dttm""",
    ):
        delays[False, center].append(delay)
        delays[True, None].append(delay)
    actual = estimates.run_approx_chart_closure_percentiles(spark, warehouse).collect()
    expected_keys = [(*group, pct) for group in delays for pct in (50, 90, 99)]
    assert Counter(row[:3] for row in actual) == Counter(expected_keys)
    for is_total, center, pct, n_values, estimate in actual:
        values = np.array(delays[is_total, center])
        assert n_values == len(values) and values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= n_values * (pct / 100 + 0.005) + 1
        assert (values <= estimate).sum() >= n_values * (pct / 100 - 0.005) - 1


def assert_heavy_hitters(charges_df):
    actual = {
        row[:2]: row for row in estimates.approx_heavy_charge_keys(charges_df).collect()
    }
    total = charges_df.count()
    is_candidate = F.col("count") >= 0.004 * total
    exact_counts = {
        (column, value): line_count
        for column in estimates.CHARGE_KEYS
        for value, line_count in charges_df.groupBy(column)
        .count()
        .filter(is_candidate)
        .collect()
        if value is not None
    }
    assert (
        {key for key in exact_counts if exact_counts[key] >= 0.005 * total}
        <= actual.keys()
        <= exact_counts.keys()
    )
    for key, row in actual.items():
        assert (
            row.total_lines == total
            and abs(row.lines_estimate - exact_counts[key]) <= 0.001 * total
        )


def test_heavy_charge_keys(spark, warehouse):
    assert_heavy_hitters(spark.read.parquet(f"{warehouse}/charges.parquet"))


def test_heavy_charge_keys_at_thresholds_with_long_tail(spark):
    key_expr = "CASE WHEN id % 1000 < 5 THEN 'in' WHEN id % 10000 > 9960 THEN 'out' ELSE string(id) END"
    columns = [f"{key_expr} AS {name}" for name in estimates.CHARGE_KEYS]
    assert_heavy_hitters(spark.range(400_000).selectExpr(*columns))


def test_specialty_overlap(spark, warehouse):
    query = """SELECT dept_specialty_name AS s, list(mrn) FROM {{completed_visits}}
              WHERE s IS NOT NULL AND mrn IS NOT NULL GROUP BY 1"""
    patients = {
        specialty: set(mrns) for specialty, mrns in fetch_sql_rows(warehouse, query)
    }
    actual = estimates.run_approx_specialty_overlap(spark, warehouse).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(patients), 2))
    for a, b, union_size, intersection_size in actual:
        tolerance = max(0.04 * len(patients[a] | patients[b]), 2)
        assert union_size == pytest.approx(
            len(patients[a] | patients[b]), abs=tolerance
        )
        assert intersection_size == pytest.approx(
            len(patients[a] & patients[b]), abs=tolerance
        )


def test_specialty_overlap_with_sketches_in_estimation_mode(spark):
    appointment_df = spark.range(600_000).selectExpr(
        "'1' AS csn",
        "'Completed' AS appt_status",
        "if(id < 300000, 'A', 'B') AS dept_specialty_name",
        "string(id % 500000) AS mrn",
    )
    ((_, _, union_size, intersection_size),) = estimates.approx_specialty_overlap(
        appointment_df
    ).collect()
    assert (union_size, intersection_size) == pytest.approx(
        (500_000, 100_000), abs=20_000
    )


def test_audit_sample_is_complete_uniform_and_deterministic(spark, warehouse):
    strata = {
        row[:3]: sorted(row[3])
        for row in fetch_sql_rows(
            warehouse,
            """SELECT department_name, year_quarter, patient_status, list(pat_enc_csn_id)
               FROM {{eligible_encounters}} GROUP BY ALL""",
        )
    }
    encounters_df = run_eligible_encounters(spark, warehouse)
    sample = sample_encounters_for_audit(encounters_df).collect()
    assert Counter(row[1:4] for row in sample) == {
        key: min(len(strata[key]), 10) for key in strata
    }
    assert sum(row.sample_weight for row in sample) == pytest.approx(
        sum(map(len, strata.values()))
    )
    in_lower_half = [
        strata[row[1:4]].index(row.pat_enc_csn_id) < row.stratum_size / 2
        for row in sample
        if row.stratum_size >= 20
    ]
    assert len(in_lower_half) < 1000 or 0.45 < np.mean(in_lower_half) < 0.55
    assert_rows_equal(
        sample_encounters_for_audit(encounters_df.repartition(3, F.col("mrn"))), sample
    )
