"""Compare graph operators with Python reference implementations on forests, long chains and cycles."""

import random
from collections import Counter

import numpy as np
import pytest

from ambulytics.operators.graphs import (
    connected_components,
    page_rank,
    compute_subtree_totals,
    trace_roots,
)
from ambulytics.reports.networks import run_provider_flow_rank
from ambulytics.sources.scratch import materialize
from tests.compare import assert_rows_equal, fetch_sql_rows


@pytest.fixture(scope="module")
def parents():
    """Parent map with shuffled IDs: a 40-edge chain, a star, a self-loop and a 7-cycle with a tail."""
    edges = {n: n - 1 for n in range(1, 41)}
    edges |= dict.fromkeys(range(51, 70), 50)
    edges |= {70: 70, 71: 70}
    edges |= {80 + n: 80 + (n + 1) % 7 for n in range(7)} | {
        n: n - 1 for n in range(87, 99)
    }
    ids = random.Random(5).sample(range(100), 100)
    return {ids[node]: ids[parent] for node, parent in edges.items()}


def trace_ancestor_path(node, parents):
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_trace_roots(spark, parents):
    paths = [trace_ancestor_path(node, parents) for node in parents]
    expected = [
        (
            (path[0], None, None)
            if path[-1] in parents
            else (path[0], path[-1], len(path) - 1)
        )
        for path in paths
    ]
    roots_df = trace_roots(
        spark.createDataFrame(parents.items(), "node int, parent int")
    )
    assert_rows_equal(roots_df, expected)


def test_compute_subtree_totals(spark, parents):
    values = [(node, node % 3, node + 1) for node in range(100) if node % 5]
    expected = Counter()
    for node, key, value in values:
        expected.update(
            {(ancestor, key): value for ancestor in trace_ancestor_path(node, parents)}
        )
    totals_df = compute_subtree_totals(
        spark.createDataFrame(parents.items(), "node int, parent int"),
        spark.createDataFrame(values, "node int, key int, value long"),
        ["key"],
        ["value"],
    )
    assert_rows_equal(
        totals_df, [(*group_key, total) for group_key, total in expected.items()]
    )


def test_connected_components(spark, parents):
    edges = [(a, b) for a, b in parents.items() if a != b]
    labels = {node: node for edge in edges for node in edge}
    for a, b in edges * len(edges):
        labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = connected_components(
        spark.createDataFrame(parents.items(), "a int, b int")
    )
    assert_rows_equal(components_df, labels.items())


def reference_pagerank(nodes, edges, damping=0.85):
    """Compute PageRank by solving its linear system directly."""
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    ).tolist()


@pytest.mark.parametrize(
    "edges",
    [[], [(0, 1, 1), (1, 0, 1), (2, 0, 3), (2, 3, 1)]],
    ids=["no edges", "a trap, a dead end and a loner"],
)
def test_page_rank(spark, edges):
    nodes = list(range(5))
    ranks_df = page_rank(
        spark.range(5).toDF("node"),
        spark.createDataFrame(edges, "source long, target long, weight long"),
        damping=0.3,
    )
    assert_rows_equal(
        ranks_df, zip(nodes, reference_pagerank(nodes, edges, damping=0.3))
    )


def test_page_rank_does_not_broadcast_edges(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        if "score" in df.columns:
            df.collect()
            df.explain()
        return materialize(df)

    monkeypatch.setattr(
        "ambulytics.operators.graphs.materialize", explain_and_materialize
    )
    edges_df = spark.range(4).selectExpr(
        "id AS source", "(id + 1) % 4 AS target", "1 AS weight"
    )
    ranks_df = page_rank(spark.range(4).toDF("node"), edges_df, damping=0.01)
    plans = capsys.readouterr().out
    assert "isFinalPlan=true" in plans and "Join" in plans and "Broadcast" not in plans
    assert_rows_equal(ranks_df, [(node, 0.25) for node in range(4)])


def test_provider_flow_rank(spark, tangled_warehouse):
    transitions = fetch_sql_rows(
        tangled_warehouse,
        """SELECT lag(visit_prov_id) OVER (PARTITION BY mrn ORDER BY appt_time, visit_prov_id),
                  visit_prov_id, 1
           FROM {{completed_visits}}
           WHERE mrn IS NOT NULL AND visit_prov_id IS NOT NULL AND appt_time IS NOT NULL""",
    )
    providers = sorted({target for _, target, _ in transitions})
    edges = [
        transition
        for transition in transitions
        if transition[0] not in (None, transition[1])
    ]
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    scores = zip(providers, reference_pagerank(providers, edges))
    assert_rows_equal(
        run_provider_flow_rank(spark, tangled_warehouse),
        [
            (provider, in_degree[provider], out_degree[provider], score)
            for provider, score in scores
        ],
    )
