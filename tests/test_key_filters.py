"""Test that key-range and Bloom filters have no false negatives and reduce rows read and shuffled."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ambulytics.operators.joins import filter_by_batch_keys
from ambulytics.operators.key_filters import (
    MAX_RANGES,
    merge_nearest_ranges,
    compute_key_ranges,
    might_be_in,
    within_ranges_of,
)
from ambulytics.operators.merge import compute_merge_changes, upsert
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table
from tests.compare import assert_rows_equal, get_physical_plan
from tests.work import measured_work

STORED_ROWS = 400_000


def make_key_value_df(ids_df, value):
    return ids_df.select(
        F.format_string("E%07d", "id").alias("key"), F.lit(value).alias("value")
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored") / "rows")
    make_key_value_df(spark.range(STORED_ROWS), "old").write.option(
        "parquet.page.row.count.limit", 1_000
    ).parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def daily(spark):
    """Daily batch of 5,000 recent keys (the last 1,000 are new) plus one old key."""
    recent_ids_df = spark.range(STORED_ROWS - 4_000, STORED_ROWS + 1_000)
    return materialize(
        make_key_value_df(recent_ids_df.union(spark.range(12, 13)), "new")
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.sets(st.text("019 Né🙂", max_size=5), min_size=1), st.integers(1, 6))
def test_merged_ranges_cover_each_key_exactly_once(keys, max_ranges):
    ranges = merge_nearest_ranges([(key, key) for key in sorted(keys)], max_ranges)
    assert len(ranges) == min(max_ranges, len(keys))
    assert all(
        sum(lower <= key <= upper for lower, upper in ranges) == 1 for key in keys
    )


def test_digit_carry_between_consecutive_ids_is_not_treated_as_gap():
    keys = [*map("{:05d}".format, [3, *range(9_950, 10_050), 10_090]), "NULL"]
    assert merge_nearest_ranges([(key, key) for key in keys], 4)[0] == (
        "00003",
        "00003",
    )
    assert merge_nearest_ranges([(key, key) for key in keys], 5)[-2:] == [
        ("10090", "10090"),
        ("NULL", "NULL"),
    ]


@pytest.mark.parametrize(
    "form", ["id", "int(id - 500000)", "format_string('%09d', id)"]
)
def test_key_ranges_match_clusters_in_large_batch(spark, form):
    clusters = [(12, 12), (100_000, 129_999), (700_000, 700_001), (950_000, 999_999)]
    ids_df = spark.range(1_000_000).filter(
        " OR ".join(f"id BETWEEN {a} AND {b}" for a, b in clusters)
    )
    bounds_df = ids_df.filter(
        F.col("id").isin([bound for cluster in clusters for bound in cluster])
    ).selectExpr("id", form)
    key_by_id = dict(bounds_df.collect())
    batch_df = ids_df.selectExpr(f"{form} AS key").union(spark.sql("SELECT NULL"))
    assert compute_key_ranges(batch_df, "key", 4) == [
        (key_by_id[a], key_by_id[b]) for a, b in clusters
    ]


def test_null_keys_match_nothing_and_unsupported_key_type_raises(spark, stored):
    assert filter_by_batch_keys(
        stored, spark.sql("SELECT string(NULL) AS key"), ["key"]
    ).isEmpty()
    with pytest.raises(TypeError, match="not double"):
        compute_key_ranges(spark.sql("SELECT 1D AS key"), "key")


def test_upsert_accepts_key_types_without_range_support(spark):
    target_df = spark.sql(
        "SELECT DATE '2024-01-01' + int(id) AS key, 'old' AS value FROM range(2)"
    )
    source_df = spark.sql("SELECT DATE '2024-01-02' AS key, 'new' AS value")
    assert_rows_equal(
        upsert(target_df, source_df, ["key"]).select("value"), [("old",), ("new",)]
    )


def test_outlier_key_does_not_defeat_data_skipping(spark, stored, daily):
    matched_df = filter_by_batch_keys(stored, daily, ["key"])
    with measured_work(spark) as metrics:
        assert matched_df.count() == 4_001
    assert metrics.rows_read <= 2 * 5_001


def test_compute_merge_changes_avoids_full_scan(spark, stored, daily):
    with measured_work(spark) as metrics:
        changes_df = compute_merge_changes(
            stored, daily.withColumn("day", F.lit(1)), ["key"], "day", ["value"]
        )
        assert_rows_equal(
            changes_df.groupBy("action").count(), [("INSERT", 1_000), ("UPDATE", 4_001)]
        )
    assert metrics.rows_read < STORED_ROWS / 10


def test_upsert_shuffles_only_rows_in_source_key_ranges(
    spark, configure, stored, daily
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with measured_work(spark) as metrics:
        merged_df = materialize(upsert(stored, daily, ["key"]))
    assert metrics.rows_shuffled < STORED_ROWS / 10
    assert_rows_equal(
        merged_df.groupBy("value").count(),
        [("new", 5_001), ("old", STORED_ROWS - 4_001)],
    )


def test_max_ranges_on_wide_table_stay_under_jit_method_size_limit(
    spark, configure, sample_warehouse
):
    configure("spark.sql.adaptive.enabled", False)
    landing_df = read_table(spark, sample_warehouse, "appointment_raw")
    assert len(compute_key_ranges(landing_df, "csn")) == MAX_RANGES
    generated_code = get_physical_plan(
        landing_df.filter(within_ranges_of(landing_df, "csn")), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


@pytest.mark.parametrize("n_keys", [5_001, 1_200])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    stored, daily, n_keys
):
    candidates_df = stored.filter(might_be_in(daily.select("key"), "key", n_keys))
    assert candidates_df.join(daily, "key").count() == 4_001
    assert (
        candidates_df.count() - 4_001 < (0.03 if n_keys > 5_000 else 0.3) * STORED_ROWS
    )


def test_bloom_filter_handles_empty_key_set_and_mixed_integer_widths(spark):
    numbers_df = spark.range(100).selectExpr("int(id) AS number")
    assert numbers_df.filter(might_be_in(spark.range(0), "number")).isEmpty()
    assert numbers_df.filter(might_be_in(spark.range(100), "number")).count() == 100


def test_bloom_filter_is_skipped_for_too_many_keys(spark):
    result_df = spark.range(10).filter(might_be_in(spark.range(10**12), "id"))
    assert "Subquery" not in get_physical_plan(result_df) and result_df.count() == 10
