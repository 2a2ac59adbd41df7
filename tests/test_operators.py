"""Test operators against brute-force results on small random data, with and without hot-key splitting."""

import random
from collections import Counter
from itertools import combinations, groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ambulytics.operators.asof import find_last_event_by_day, find_next_event_by_day
from ambulytics.operators.intervals import (
    find_smallest_covering_values,
    sum_open_intervals,
)
from ambulytics.operators.itemsets import find_frequent_itemsets
from ambulytics.operators.matching import match_greedily
from ambulytics.operators.merge import upsert
from ambulytics.operators.percentiles import compute_bucketed_percentiles
from ambulytics.operators.ranking import PackedSortKey
from ambulytics.operators.sequences import collapse_runs, with_previous
from ambulytics.operators.skew import (
    HOT_ROWS_SETTING,
    HotKeys,
    repeat_rows,
    skew_join,
    salted_left_join,
)
from tests.compare import assert_rows_equal
from tests.work import measured_work


@pytest.fixture
def draw():
    return random.Random(11)


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, configure, draw, how):
    configure(HOT_ROWS_SETTING, 5)
    keys = draw.choices([None, 1, 2, 3, 4], weights=[30, 60, 30, 2, 2], k=120)
    skewed_df = spark.createDataFrame(
        [(key, "copy") for key in keys], "key int, left string"
    )
    lookup_df = spark.createDataFrame(
        [(1, 1), (1, 2), (3, 3), (9, 4), (None, 5)], "key long, right int"
    )
    assert_rows_equal(
        skew_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


def test_skew_join_spreads_hot_key_across_partitions(spark, configure):
    configure(HOT_ROWS_SETTING, 500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(90_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(90_000).toDF("key")
    assert largest_partition_share(skewed_df.join(lookup_df, "key")) > 1 / 3
    assert largest_partition_share(skew_join(skewed_df, lookup_df, ["key"])) < 1 / 5


def test_skew_join_spreads_hot_key_from_single_input_partition(spark, configure):
    configure(HOT_ROWS_SETTING, 500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(30_000, numPartitions=1).selectExpr(
        "id * 0 AS key", "id AS `a.b`", "map(1, id)"
    )
    joined = skew_join(skewed_df, spark.range(10).toDF("key"), ["key"])
    assert joined.count() == 30_000 and largest_partition_share(joined) < 1 / 4


def test_salted_left_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    keys_df = spark.range(9_000).toDF("key")
    joined = salted_left_join(keys_df, skewed_df, ["key"])
    assert_rows_equal(joined, keys_df.join(skewed_df, "key", "left").collect())
    assert largest_partition_share(joined) < 1 / 6


def test_packed_sort_key_preserves_order_and_round_trips(spark):
    sort_key = PackedSortKey(a=6, b=31, c=26)
    counts = list(product([0, 63], [0, 1, 2**31 - 1], [0, 2**26 - 1]))
    df = spark.createDataFrame(counts[::-1], "a int, b int, c int")
    packed = df.select(
        sort_key.pack(**{name: df[name] for name in "abc"}).alias("packed")
    ).orderBy("packed")
    assert (
        packed.select(*[sort_key.unpack("packed", name) for name in "abc"]).collect()
        == counts
    )
    with pytest.raises(ValueError, match="63 bits"):
        PackedSortKey(a=32, b=32)


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert not HotKeys(spark.range(300_000), ["id"])


def test_repeat_rows_spreads_large_count_across_partitions(spark):
    counts = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 160_001)], "key string, copies long"
    )
    repeated = repeat_rows(counts, "copies")
    assert_rows_equal(repeated.groupBy("key").count(), [("b", 1), ("c", 160_001)])
    assert largest_partition_share(repeated) < 1 / 4


@pytest.mark.usefixtures("any_key_size")
def test_upsert_overwrites_every_match_and_is_idempotent(spark):
    schema = "key int, value string"
    target = spark.createDataFrame(
        [(1, "a"), *[(2, "b")] * 5, *[(None, "c")] * 4], schema
    )
    source = spark.createDataFrame([(2, None), (3, "d")], schema)
    expected = [(1, "a"), *[(2, None)] * 5, (3, "d"), *[(None, "c")] * 4]
    merged = upsert(target, source, ["key"])
    assert_rows_equal(merged, expected)
    assert_rows_equal(upsert(merged, source, ["key"]), expected)


@pytest.mark.usefixtures("any_key_size")
def test_greedy_matching_equals_sequential_reference(spark, draw):
    hosts = [0] * 4 + list(range(8))
    pairs = {
        (applicant, host) for applicant in range(40) for host in draw.sample(hosts, 3)
    }
    ranked = sorted((draw.randrange(4), *pair) for pair in pairs)
    accepted = {}
    for _, applicant, host in ranked:
        if applicant not in accepted and list(accepted.values()).count(host) < 5:
            accepted[applicant] = host
    matched = match_greedily(
        spark.createDataFrame(ranked, "priority int, applicant int, host int"), 5
    )
    assert_rows_equal(matched.select("applicant", "host"), accepted.items())


@pytest.fixture
def events(draw):
    """Return sorted (key, day, position, value) rows with long runs that span multiple days."""
    keys = ["hot"] * 150 + ["warm"] * 20 + ["cold"]
    values = draw.choices(["x", "y", None], weights=[8, 1, 2], k=len(keys))
    return sorted((key, draw.randrange(40), n, values[n]) for n, key in enumerate(keys))


EVENT_SCHEMA = "key string, day int, position int, value string"


@pytest.mark.usefixtures("any_key_size")
def test_with_previous(spark, events):
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    blocks = HotKeys(df, ["key"]).split_by("day")
    actual = with_previous(df, ["key"], ["day", "position"], ["position"], blocks)
    expected = [
        (row[2], previous[2] if previous and previous[0] == row[0] else None)
        for previous, row in zip([None, *events], events)
    ]
    assert_rows_equal(actual.select("position", "previous.position"), expected)


@pytest.mark.usefixtures("any_key_size")
def test_collapse_runs(spark, events):
    expected = []
    for key, key_events in groupby(events, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_events, lambda row: row[3])]
        for run_number, (run, next_run) in enumerate(zip(runs, [*runs[1:], None]), 1):
            next_start = next_run and next_run[0][1]
            expected.append(
                (
                    key,
                    run[0][3],
                    run_number,
                    run[0][1],
                    run[-1][1],
                    len(run),
                    next_start,
                )
            )
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    blocks = HotKeys(df, ["key"]).split_by("day")
    actual = collapse_runs(
        df, ["key"], ["day", "position"], ["value"], F.lit(1), blocks
    )
    assert_rows_equal(actual, expected)


def test_next_and_last_event_by_day(spark, events):
    probes = [(key, day) for key in ("warm", "cold", "absent") for day in range(-1, 42)]
    probes_df = spark.createDataFrame(probes * 2, "key string, day int")
    events_df = spark.createDataFrame([*events, ("warm", None, 0, None)], EVENT_SCHEMA)
    days = {key: [row[1] for row in events if row[0] == key] for key, _ in probes}
    assert_rows_equal(
        find_next_event_by_day(probes_df, events_df, ["key"], "day", "day"),
        [
            (key, as_of, min((d for d in days[key] if d > as_of), default=None))
            for key, as_of in probes
        ],
    )
    assert_rows_equal(
        find_last_event_by_day(probes_df, events_df, ["key"], "day", "day"),
        [
            (key, as_of, max((d for d in days[key] if d <= as_of), default=None))
            for key, as_of in probes
        ],
    )


def test_sum_open_intervals(spark, draw):
    bounds = [None, *range(-5, 30)]
    rows = [
        (draw.choice(["a", None]), draw.choice(bounds), draw.choice(bounds), 2)
        for _ in range(30)
    ]
    expected = Counter()
    for key, first, last, weight in rows:
        if None not in (first, last):
            expected.update(
                {
                    (key, point): weight
                    for point in range(max(first, 0), min(last, 20) + 1)
                }
            )
    intervals = spark.createDataFrame(
        rows, "key string, first int, last int, weight int"
    )
    interval_cols = ("first", "last", "weight")
    totals = sum_open_intervals(
        intervals, ["key"], "at", F.lit(0), F.lit(20), open=interval_cols
    )
    assert_rows_equal(
        totals, [(*group_key, total) for group_key, total in expected.items()]
    )


def test_bucketed_percentiles(spark, draw):
    groups = {
        "one": [5.0],
        "far apart": [-1e9, 1e9],
        None: [float(draw.randrange(4)) for _ in range(50)],
        "wide": [
            draw.choice([-1, 1, 1]) * draw.lognormvariate(0, 3) for _ in range(500)
        ],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    histogram = (
        spark.createDataFrame(rows, "key string, x double").groupBy("key", "x").count()
    )
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    assert_rows_equal(
        compute_bucketed_percentiles(histogram, ["key"], "x", quantiles),
        [
            (key, *np.quantile(x, list(quantiles.values())).tolist())
            for key, x in groups.items()
        ],
    )


def test_frequent_itemsets_with_one_huge_basket(spark, draw):
    baskets = {
        (group, basket_id): set(draw.choices("abcdeÉZ", k=draw.randint(1, 8)))
        for group, size in (("large", 80), ("small", 6))
        for basket_id in range(size)
    }
    counts = Counter(
        (group, subset)
        for (group, _), items in baskets.items()
        for size in range(1, 5)
        for subset in combinations(sorted(items), size)
    )
    sizes = Counter(group for group, _ in baskets)
    baskets["large", 0] |= {f"rare {n}" for n in range(3000)}
    rows = [(*basket, item) for basket, items in baskets.items() for item in items]
    items_df = spark.createDataFrame(rows * 2, "group string, basket int, item string")
    assert_rows_equal(
        find_frequent_itemsets(items_df, max_size=4, min_baskets=3, one_in=10),
        [
            (group, list(subset), count, sizes[group])
            for (group, subset), count in counts.items()
            if count >= 3 and count * 10 >= sizes[group]
        ],
    )


def test_smallest_covering_values_with_duplicates_and_null_keys(spark, draw):
    ranges = [
        (
            draw.choice(["a", "b", "c", None]),
            first,
            draw.choice([first + draw.randrange(-1, 12), 40]),
            value,
        )
        for first, value in [
            (draw.randrange(41), draw.randrange(25)) for _ in range(90)
        ]
    ]
    points = list(product(["a", "b", "c", "without ranges", None], range(0, 41, 2)))
    actual = find_smallest_covering_values(
        spark.createDataFrame(points + points[:9], "key string, at int"),
        spark.createDataFrame(
            ranges + ranges[:9], "key string, first int, last int, value int"
        ),
        *[["key"], "at", "value", 3, 40],
    )

    def get_covering_values(key, point):
        return {
            value
            for range_key, first, last, value in ranges
            if key and range_key == key and first <= point <= last
        }

    expected = [
        (key, point, *sorted(get_covering_values(key, point))[:3])
        for key, point in points
    ]
    assert Counter(
        (key, point, *values) for key, point, values in actual.collect()
    ) == Counter(expected)


def test_points_and_open_ended_ranges_are_not_replicated_per_block_size(
    spark, many_tasks
):
    points = spark.range(2_000).selectExpr("id % 2 AS key", "int(id div 2) AS at")
    ranges = points.selectExpr("key", "at AS first", "999 AS last", "-at AS value")
    with measured_work(spark) as metrics:
        actual = find_smallest_covering_values(
            points, ranges, ["key"], "at", "value", 3, 999
        ).collect()
    assert len(actual) == 2_000
    assert all(values == list(range(-point, 1))[:3] for _, point, values in actual)
    assert metrics.rows_shuffled < 4 * 2_000
