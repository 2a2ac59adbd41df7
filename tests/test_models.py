"""Test models for holdout performance against baselines, data leakage and edge-case input."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ambulytics.models.durations import (
    run_visit_duration_model,
    predict_visit_durations,
)
from ambulytics.models.forecast import run_visit_volume_forecast, forecast_visit_volume
from ambulytics.models.linkage import (
    link_duplicate_patients,
    run_duplicate_patient_linkage,
)
from ambulytics.models.no_shows import predict_no_show_risk, run_no_show_risk
from ambulytics.models.segments import segment_patients, run_patient_segments
from ambulytics.models.suggestions import (
    suggest_orders,
    run_order_suggestions,
    split_by_date,
)
from ambulytics.reports.networks import get_merge_links
from ambulytics.sources.warehouse import read_table
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.made_up import make_calendar, day, make_df, parse_datetime, make_visit
from tests.work import measured_work

CUTOFF = day("2024-07-01")


@pytest.mark.parametrize("warehouse", ["tangled_warehouse", "empty_warehouse"])
@pytest.mark.parametrize(
    ("job", "column", "highest"),
    [
        (run_no_show_risk, "risk", 1),
        (run_visit_volume_forecast, "forecast_visits", 1000),
        (run_visit_duration_model, "predicted_minutes", 240),
        (run_patient_segments, "segment", 4),
        (run_order_suggestions, "score", 1),
        (run_duplicate_patient_linkage, "match_probability", 1),
    ],
)
def test_predictions_stay_in_range_on_edge_cases(
    request, spark, warehouse, job, column, highest
):
    rows = job(spark, request.getfixturevalue(warehouse)).collect()
    assert bool(rows) == (warehouse != "empty_warehouse")
    assert all(0 <= row[column] <= highest for row in rows)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (~labels).sum())


def test_no_show_risk_beats_lead_time_baseline_and_is_calibrated(
    spark, large_warehouse
):
    scored = run_no_show_risk(spark, large_warehouse).toPandas()
    upcoming_sql = (
        "SELECT count(*) FROM appointment WHERE appt_date >= DATE '2024-07-01'"
    )
    assert [(len(scored),)] == fetch_sql_rows(large_warehouse, upcoming_sql)
    labeled = scored.dropna(subset="no_show").astype({"no_show": bool})
    baseline_auc = compute_roc_auc(labeled.lead_days, labeled.no_show)
    assert compute_roc_auc(labeled.risk, labeled.no_show) > baseline_auc + 0.02
    assert labeled.risk.mean() == pytest.approx(labeled.no_show.mean(), abs=0.015)


def test_no_show_risk_has_no_label_leakage(spark, sample_warehouse):
    appointment = read_table(spark, sample_warehouse, "appointment")
    status = F.when(F.col("appt_date") < CUTOFF, F.col("appt_status")).otherwise(
        "No Show"
    )
    risks = [
        sorted(row.risk for row in predict_no_show_risk(df, CUTOFF).collect())
        for df in (appointment, appointment.withColumn("appt_status", status))
    ]
    assert risks[0] == pytest.approx(risks[1], abs=1e-9)


def test_no_show_risk_learns_synthetic_payer_rates(spark):
    no_shows_per_ten = {"Self-Pay": 6, "Commercial": 1}
    history = [
        make_visit(
            "2024-01-05", mrn=f"{payer}{n}", fin_class_name=payer, appt_status=status
        )
        for payer, no_shows in no_shows_per_ten.items()
        for n, status in enumerate(
            (["No Show"] * no_shows + ["Completed"] * (10 - no_shows)) * 50
        )
    ]
    payers = [*no_shows_per_ten, "Unseen", None]
    upcoming = [
        make_visit("2024-08-01", csn=payer, mrn=None, fin_class_name=payer)
        for payer in payers
    ]
    scored = predict_no_show_risk(
        make_df(spark, "appointment", history + upcoming), CUTOFF
    )
    risk = dict(scored.select("csn", "risk").collect())
    assert (risk["Self-Pay"], risk["Commercial"]) == pytest.approx((0.6, 0.1), abs=0.03)
    assert risk["Commercial"] < risk["Unseen"] == risk[None] < risk["Self-Pay"]


def test_forecast_extrapolates_steady_clinic_and_drops_closed_clinic(spark):
    days = make_calendar("2022-07-01", "2025-06-30")
    rows = [
        make_visit(str(row["calendar_date"])) for row in days if row["isbusinessday"]
    ] * 3
    rows += [
        make_visit("2023-06-30", dept_specialty_name=name) for name in ("CLOSED", None)
    ]
    forecast = forecast_visit_volume(
        make_df(spark, "appointment", rows), CUTOFF
    ).toPandas()
    assert list(forecast.dept_specialty_name) == ["FAMILY MEDICINE"] * 12
    assert list(forecast.forecast_visits) == pytest.approx(list(forecast.actual_visits))
    assert forecast.last_year_visits.sum() == 3 * 260


def test_forecast_uses_older_years_but_is_robust_to_outlier_dates(spark):
    def make_weekday_visits(start, end):
        return [
            make_visit(str(row["calendar_date"]))
            for row in make_calendar(start, end)
            if row["isbusinessday"]
        ]

    def forecast_total(rows):
        forecast = forecast_visit_volume(make_df(spark, "appointment", rows), CUTOFF)
        return forecast.agg(F.sum("forecast_visits")).first()[0]

    recent = make_weekday_visits("2019-07-01", "2024-06-30") * 3
    outliers = [make_visit(f"{year}-03-04") for year in (1925, 1990, 2004, 2015)]
    assert forecast_total(recent + outliers) == pytest.approx(
        forecast_total(recent), rel=0.005
    )
    assert forecast_total(
        recent + make_weekday_visits("2018-07-01", "2019-06-30") * 12
    ) < 0.97 * forecast_total(recent)


def test_forecast_beats_last_year_baseline_without_leakage(spark, large_warehouse):
    appointment = read_table(spark, large_warehouse, "appointment")
    forecast = forecast_visit_volume(appointment, CUTOFF)
    closed_months = forecast.where("month_start < DATE '2025-02-01'").toPandas()
    errors = (
        closed_months[["forecast_visits", "last_year_visits"]]
        .sub(closed_months.actual_visits, axis=0)
        .abs()
    )
    assert errors.forecast_visits.sum() < errors.last_year_visits.sum()
    history_only = forecast_visit_volume(
        appointment.where(F.col("appt_date") < CUTOFF), CUTOFF
    )
    assert_rows_equal(
        history_only.drop("actual_visits"), forecast.drop("actual_visits").collect()
    )


def test_duration_model_beats_visit_type_median_baseline(spark, large_warehouse):
    medians = fetch_sql_rows(
        large_warehouse,
        """SELECT prc_name, median(minutes)
           FROM (SELECT *, epoch(visit_end_dttm - phys_enter_dttm) / 60 AS minutes
                 FROM appointment_raw)
           WHERE appt_time < DATE '2024-10-01' AND minutes > 0 AND minutes <= 240 GROUP BY 1""",
    )
    labeled = run_visit_duration_model(spark, large_warehouse).dropna().toPandas()
    mae = (labeled.predicted_minutes - labeled.actual_minutes).abs().mean()
    assert (
        mae
        < 0.95
        * (labeled.prc_name.map(dict(medians)) - labeled.actual_minutes).abs().mean()
    )


def test_duration_model_has_no_label_leakage(spark, sample_warehouse):
    landing = read_table(spark, sample_warehouse, "appointment_raw")
    masked_end = F.when(F.col("appt_time") < F.lit(CUTOFF), F.col("visit_end_dttm"))
    unmasked, masked = (
        predict_visit_durations(df, CUTOFF).drop("actual_minutes")
        for df in (landing, landing.withColumn("visit_end_dttm", masked_end))
    )
    assert_rows_equal(masked, unmasked.collect())


def test_duration_model_learns_per_provider_durations(spark):
    def make_timed_visit(visit_date, provider, minutes):
        start = parse_datetime(f"{visit_date} 09:00")
        times = {
            "phys_enter_dttm": start,
            "visit_end_dttm": start + timedelta(minutes=minutes),
        }
        return {"csn": provider, "visit_prov_id": provider, "appt_time": start, **times}

    durations = {"quick": 10, "usual": 20, "slow": 40}
    rows = [make_timed_visit("2024-01-05", *entry) for entry in durations.items()] * 200
    rows += [
        make_timed_visit("2024-01-05", "quick", minutes)
        for minutes in (-5, 0, 239, 5000)
    ]
    rows += [
        make_timed_visit("2024-08-01", provider, 1) for provider in (*durations, "new")
    ]
    scored = predict_visit_durations(make_df(spark, "appointment_raw", rows), CUTOFF)
    predicted = dict(scored.select("csn", "predicted_minutes").collect())
    assert predicted == pytest.approx({**durations, "new": 20}, rel=0.03)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def reference_kmeans_cost(points, seed):
    labels = squared_distances(
        points, np.random.default_rng(seed).choice(points, 5)
    ).argmin(axis=1)
    for _ in range(60):
        distances = squared_distances(points, compute_centroids(points, labels))
        labels = distances.argmin(axis=1)
    return distances.min(axis=1).sum()


@pytest.mark.parametrize(
    "warehouse", ["sample_warehouse", "large_warehouse", "tangled_warehouse"]
)
def test_segmentation_cost_is_close_to_best_kmeans_restart(request, spark, warehouse):
    patients = run_patient_segments(
        spark, request.getfixturevalue(warehouse)
    ).toPandas()
    points = np.log1p(patients.iloc[:, 1:5].to_numpy())
    labels = patients.segment.to_numpy()
    assert set(labels) == set(range(5))
    distances = squared_distances(points, compute_centroids(points, labels))
    assert (distances.argmin(axis=1) == labels).mean() > 0.98
    cost = distances[np.arange(len(labels)), labels].sum()
    assert cost < 1.15 * min(reference_kmeans_cost(points, seed) for seed in range(20))


def test_five_distinct_visit_counts_produce_five_segments(spark):
    counts = [1, 2, 3, 4, 900] + [1] * 200
    rows = [
        make_visit("2024-01-01", mrn=str(n))
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    segments = segment_patients(make_df(spark, "appointment", rows)).select(
        "completed", "segment"
    )
    assert_rows_equal(segments.distinct(), [(1, 0), (2, 1), (3, 2), (4, 3), (900, 4)])


def test_suggestions_beat_popularity_baseline_on_held_out_orders(
    spark, large_warehouse
):
    orders = read_table(spark, large_warehouse, "order_activations").dropna()
    history = orders.where(F.col("order_date") < CUTOFF)
    basket_keys = ["protocol_name", "pat_enc_csn_id"]
    order_hash = F.xxhash64("pat_enc_csn_id", "order_description")
    held_out = (
        orders.where(F.col("order_date") >= CUTOFF)
        .groupBy(*basket_keys)
        .agg(
            F.min_by("order_description", order_hash),
            F.collect_set("order_description"),
        )
        .toDF(*basket_keys, "hidden", "placed")
        .where("size(placed) > 1")
    )
    observed = orders.join(held_out, basket_keys).where("order_description != hidden")
    suggested = defaultdict(set)
    for row in suggest_orders(history, observed).collect():
        suggested[row.protocol_name, row.pat_enc_csn_id].add(row.order_description)
    popularity = defaultdict(Counter)
    for protocol, item in history.select(
        "protocol_name", "order_description"
    ).collect():
        popularity[protocol][item] += 1

    hits = baseline_hits = 0
    for protocol, csn, hidden, placed in held_out.collect():
        selected = set(placed) - {hidden}
        assert not suggested[protocol, csn] & selected
        hits += hidden in suggested[protocol, csn]
        ranking = [
            item
            for item, _ in popularity[protocol].most_common()
            if item not in selected
        ]
        baseline_hits += hidden in ranking[:3]
    assert hits > baseline_hits


@pytest.fixture
def orders(spark):
    def from_baskets(baskets):
        rows = [
            dict(
                protocol_name="P",
                pat_enc_csn_id=str(n),
                auth_prov_id=provider,
                order_description=item,
            )
            for n, (provider, items) in enumerate(baskets)
            for item in [*items, None]
        ]
        return make_df(spark, "order_activations", rows * 2)

    return from_baskets


def test_suggestions_use_cooccurrence_and_provider_preferences(orders):
    history = orders([("1", "ab"), ("1", "cd"), ("1", "cd"), ("2", "e")] * 40)
    best = suggest_orders(
        history, orders([(None, "a"), (None, "c"), ("2", "?")]), count=1
    )
    assert_rows_equal(
        best.select("pat_enc_csn_id", "order_description"), zip("012", "bde")
    )


@pytest.mark.parametrize("others", [5_000, 50_000])
def test_rare_provider_preference_ranks_first_regardless_of_other_volume(
    orders, others
):
    large_basket = ("3", [f"order {n}" for n in range(3_000)])
    history = orders([*[("1", "xy")] * 40, *[("2", "abcd")] * others, large_basket])
    best = suggest_orders(history, orders([("1", "x")]), count=1).first()
    assert best.order_description == "y" and best.score > 0.9


def reference_order_scores(history, provider, selected):
    """Score every unselected order directly from the model's formula, highest score first."""
    baskets = [set(items) for _, items in history]
    provider_baskets = [
        set(items) for prov_id, items in history if provider and prov_id == provider
    ]

    def smoothed_log_odds(item, sample, prior):
        probability = (sum(item in basket for basket in sample) + 20 * prior) / (
            len(sample) + 20
        )
        return math.log(probability / (1 - probability))

    scores = {}
    for item in set().union(*baskets) - set(selected):
        prior = sum(item in basket for basket in baskets) / (len(baskets) + 1)
        log_odds = smoothed_log_odds(item, provider_baskets, prior)
        for antecedent in selected:
            matching_baskets = [basket for basket in baskets if antecedent in basket]
            if any(item in basket for basket in matching_baskets):
                shift = smoothed_log_odds(item, matching_baskets, prior) - math.log(
                    prior / (1 - prior)
                )
                log_odds += shift / math.sqrt(len(selected))
        scores[item] = 1 / (1 + math.exp(-log_odds))
    return dict(sorted(scores.items(), key=lambda entry: -entry[1]))


def assert_top_ranked_orders(orders, history, current):
    actual = (
        suggest_orders(orders(history), orders(current))
        .orderBy("suggestion_rank")
        .collect()
    )
    for n, basket in enumerate(current):
        scores = reference_order_scores(history, *basket)
        suggested = {
            row.order_description: row.score
            for row in actual
            if row.pat_enc_csn_id == str(n)
        }
        assert list(suggested.values()) == pytest.approx(list(scores.values())[:3])
        assert suggested == pytest.approx({item: scores[item] for item in suggested})


def test_rare_cooccurring_order_outranks_thirty_common_orders(orders):
    common = [[f"common {n}" for n in range(start, 30, 5)] for start in range(5)]
    history = [("1", items) for items in common * 400]
    history += [
        ("1", [x, *common[n % 5], *["y"] * (n < 6)])
        for x in ("x1", "x2")
        for n in range(40)
    ]
    assert next(iter(reference_order_scores(history, None, ["x1", "x2"]))) == "y"
    assert_top_ranked_orders(
        orders, history, [(None, ["x1", "x2"]), ("1", ["x1"]), ("1", common[0])]
    )


def test_suggestions_handle_negative_associations_and_tied_preferences(orders):
    history = (
        [("1", "abcde")] * 60
        + [("1", "f")] * 30
        + [("1", "x")] * 60
        + [("1", "xabcde")]
    )
    history += [("2", "ghijkz"), *[("1", "z")] * 55]
    assert_top_ranked_orders(orders, history, [(None, "x"), ("1", "x"), ("2", "?")])


def test_every_pair_of_a_large_basket_is_counted(orders, any_key_size):
    items = [f"order {n}" for n in range(200)]
    history = [("1", items[:25])] * 30 + [("1", "a")] * 10 + [("2", items[25:])]
    assert_top_ranked_orders(
        orders, history, [(None, items[:1]), ("1", items[:24]), ("2", items[20:90])]
    )


def test_rare_cooccurring_orders_do_not_fan_out_per_encounter(spark, orders):
    history = [("1", "abcde")] * 500 + [("2", ["a", f"rare {n}"]) for n in range(1_000)]
    with measured_work(spark) as metrics:
        actual = suggest_orders(orders(history), orders([("1", "a")] * 1_000)).collect()
    assert Counter(row.order_description for row in actual) == dict.fromkeys(
        "bcd", 1_000
    )
    assert metrics.rows_shuffled + metrics.rows_written < 300_000


def test_suggestions_match_brute_force_on_long_tail_orders(orders):
    rng = random.Random(1)

    def make_basket():
        items = {
            f"order {int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, 9))
        }
        return rng.choice([None, *"1112345"]), sorted(items)

    assert_top_ranked_orders(
        orders, [make_basket() for _ in range(300)], [make_basket() for _ in range(80)]
    )


def test_undated_orders_and_new_protocols_are_used(spark):
    placed_orders = [
        ("1", "a", CUTOFF),
        ("1", "b", None),
        ("2", "a", CUTOFF),
        ("3", "c", None),
    ]
    rows = [
        dict(
            protocol_name=name,
            pat_enc_csn_id=csn,
            order_description=item,
            order_date=order_date,
        )
        for name, (csn, item, order_date) in zip("PPPQ", placed_orders)
    ]
    history, current = split_by_date(make_df(spark, "order_activations", rows), CUTOFF)
    assert_rows_equal(history.select("order_description"), ["c"])
    assert_rows_equal(
        suggest_orders(history, current).select("pat_enc_csn_id", "order_description"),
        ["2b"],
    )


def reference_connected_components(pairs):
    """Map each ID to the set of IDs in its connected component."""
    components = {}
    for pair in pairs:
        merged = set(pair).union(*(components.get(mrn, ()) for mrn in pair))
        components |= dict.fromkeys(merged, merged)
    return components


def test_linkage_recovers_held_out_merges(spark, large_warehouse):
    patient = read_table(spark, large_warehouse, "patient")
    sampled_merge = F.when(F.xxhash64("mrn") <= 0, F.col("merged_into_mrn"))
    masked_patient = patient.withColumn("merged_into_mrn", sampled_merge)
    known_links = get_merge_links(masked_patient).collect()
    before = reference_connected_components(known_links)
    held_out = [
        (a, b)
        for a, b in get_merge_links(patient).collect()
        if b not in before.get(a, ())
    ]

    pairs = link_duplicate_patients(masked_patient).collect()
    predicted_links = [row[:2] for row in pairs if row.match_probability > 0.5]
    after = reference_connected_components(known_links + predicted_links)
    assert np.mean([b in after.get(a, ()) for a, b in held_out]) > 0.9
    assert len(predicted_links) < 0.05 * patient.count()
    assert not any(row.mrn_b in before.get(row.mrn_a, ()) for row in pairs)


@pytest.mark.parametrize(
    ("undated_name", "named_pairs"),
    [
        ("Varnok, Teb", [("300", "301")]),
        # Nearly all non-matching pairs here share a birth date, so a null date scores above a close one.
        ("Quillon, Ysa", [("300", "302"), ("301", "302"), ("302", "303")]),
    ],
)
def test_linkage_pairs_a_placeholder_name_with_one_record_only(
    spark, undated_name, named_pairs
):
    # The names and birth dates are synthetic.
    people = [("Unknown, Walk-in", "1900-01-01")] * 300 + [
        ("Quillon, Ysa", "1980-05-06"),
        ("QUILON, YSA", "1981-05-06"),
        (undated_name, None),
        ("Quillon, Ysa", "1955-11-30"),
    ]
    rows = [
        {"mrn": f"{n:03d}", "patient_name": name, "birth_date": dob and day(dob)}
        for n, (name, dob) in enumerate(people)
    ]
    assert_rows_equal(
        link_duplicate_patients(make_df(spark, "patient", rows)).select(
            "mrn_a", "mrn_b"
        ),
        [("000", f"{n:03d}") for n in range(1, 300)] + named_pairs,
    )


def all_near_pairs(records):
    """Return all record pairs of different people with similar names and birth dates, by brute force."""

    def deletion_variants(name):
        return {name[:i] + name[i + 1 :] for i in range(len(name) + 1)}

    def is_similar_date(left, right):
        if left is None or right is None or abs((left - right).days) <= 14:
            return True
        return (left.year != right.year) + (left.month != right.month) + (
            left.day != right.day
        ) == 1

    pairs = [
        (a, b)
        for a, b in permutations([row.record for row in records.collect()], 2)
        if a.person != b.person
        and deletion_variants(a.name) & deletion_variants(b.name)
        and is_similar_date(a.birth_date, b.birth_date)
    ]
    return records.sparkSession.createDataFrame(
        pairs, records.selectExpr("record a", "record b").schema
    )


def test_linkage_matches_brute_force_comparison(spark, monkeypatch, any_key_size):
    # The names and birth dates are synthetic.
    rng = random.Random(5)
    names = ["Quillon, Ysa", "Quilon, Ysa", "Quillon, Isa", "Varnok, Teb", "Varnok"]
    dates = [None] * 20 + [day("1980-01-01") + timedelta(n) for n in range(0, 900, 3)]
    people = [(rng.choice(names), rng.choice(dates), None) for _ in range(120)]
    people += [(name, dob, f"{n:03d}") for n, (name, dob, _) in enumerate(people[:30])]
    people += [(name, dob, None) for name, dob, _ in people[20:40]]
    people += [
        ("Ostrel, Miv", day(f"1981-{month_day}"), None)
        for month_day in ("02-12", "02-13", "01-25", "02-02")
    ]
    people += [
        ("Brundle, Oz", dob, None)
        for dob in (day("1950-03-04"), day("1990-10-20"), None)
    ]
    rows = [
        {
            "mrn": f"{n:03d}",
            "patient_name": name,
            "birth_date": dob,
            "merged_into_mrn": target_mrn,
        }
        for n, (name, dob, target_mrn) in enumerate(people)
    ]
    patient = make_df(spark, "patient", rows)
    actual = link_duplicate_patients(patient)
    monkeypatch.setattr("ambulytics.models.linkage._candidate_pairs", all_near_pairs)
    assert_rows_equal(actual, link_duplicate_patients(patient).collect())


def test_common_name_produces_few_pairs_and_low_scores(spark, sample_warehouse):
    # The name and birth dates are synthetic.
    ages_in_days = np.random.default_rng(1).integers(0, 30_000, 20_000).tolist()
    rows = [
        {
            "mrn": f"x{n}",
            "patient_name": "Unknown, Patient",
            "birth_date": CUTOFF - timedelta(age),
        }
        for n, age in enumerate(ages_in_days)
    ]
    patient = read_table(spark, sample_warehouse, "patient").union(
        make_df(spark, "patient", rows)
    )
    pairs = link_duplicate_patients(patient).toPandas()
    is_common = pairs.mrn_a.str.startswith("x")
    assert 0 < is_common.sum() <= len(rows)
    assert (
        pairs.match_probability[is_common].max()
        < 0.2
        < pairs.match_probability[~is_common].median()
    )
