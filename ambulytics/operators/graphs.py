"""Graph algorithms implemented as iterative joins.

Each pass is materialized to scratch storage, which truncates lineage and limits the cost of a lost
executor to one pass. Intermediate results are freed once the final result is stored. Roots with very
many descendants are salted in every join. Paths are traversed by pointer jumping, so a chain of n
edges takes about log2(n) passes.

``parents`` tables have the columns ``node`` and ``parent``, with one row per node that has a parent.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.operators.skew import HotKeys, skew_join
from ambulytics.sources.scratch import materialize, materialized

_STEPS_PER_PASS = 8


@materialized
def trace_roots(parents: DataFrame) -> DataFrame:
    """Return each ``node``'s ``root`` and distance in ``steps``, or nulls if its path enters a cycle."""
    parents = materialize(parents)
    non_roots = parents.select(
        F.col("node").alias("parent"), F.lit(False).alias("arrived")
    )
    active = materialize(
        skew_join(parents, non_roots, ["parent"], "left")
        .fillna({"arrived": True})
        .select(
            "node", F.col("parent").alias("root"), F.lit(1).alias("steps"), "arrived"
        )
    )
    resolved = active.limit(0)
    # Each pass resolves at least the shortest remaining acyclic path, so stop when none is resolved.
    while not active.filter("arrived").isEmpty():
        next_hops = resolved.union(active).toDF("root", "next", "more_steps", "arrived")
        resolved = resolved.union(active.filter("arrived"))
        active = materialize(
            skew_join(
                active.filter(~F.col("arrived")).drop("arrived"), next_hops, ["root"]
            )
            .withColumns(
                {"root": F.col("next"), "steps": F.col("steps") + F.col("more_steps")}
            )
            .select(active.columns)
        )
    return resolved.drop("arrived").unionByName(
        active.select("node"), allowMissingColumns=True
    )


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the minimum node of its ``component``.

    Self-loops are ignored. Each pass links every node to its smallest neighbour, if that is smaller
    than the node itself, and contracts the resulting trees.
    """
    edges = materialize(_normalize_edges(edges))
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not edges.isEmpty():
        roots = trace_roots(edges.groupBy("a").agg(F.min("b")).toDF("node", "parent"))
        labels = materialize(_map_to_roots(labels, roots, "component"))
        edges = materialize(
            _normalize_edges(
                _map_to_roots(_map_to_roots(edges, roots, "a"), roots, "b")
            )
        )
    return labels


def compute_subtree_totals(
    parents: DataFrame, values: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures over each ``node`` and all its descendants, grouped by ``keys``.

    The transitive closure is never built, so depth adds passes but not rows. Each cycle is broken by
    removing its minimum node's parent edge, and all members of the cycle get that node's total.
    """
    min_ancestors = _find_min_ancestors(parents)
    is_cycle_root = F.col("node") == F.col("least")
    # A marker placed at the removed edge's target propagates up through exactly the cycle's members.
    cycle_markers = min_ancestors.filter(is_cycle_root).select(
        F.col("parent").alias("node"), F.lit(True).alias("_mark")
    )
    totals = _compute_forest_totals(
        min_ancestors.filter(~is_cycle_root).select("node", "parent"),
        values.withColumn("_mark", F.lit(False)).unionByName(
            cycle_markers, allowMissingColumns=True
        ),
        [*keys, "_mark"],
        measures,
    )
    cycle_nodes = min_ancestors.join(
        totals.filter("_mark"), "node", "left_semi"
    ).select("node", "least")
    subtree_totals = totals.filter(~F.col("_mark")).drop("_mark")
    cycle_totals = cycle_nodes.join(
        subtree_totals.withColumnRenamed("node", "least"), "least"
    ).drop("least")
    return subtree_totals.join(cycle_nodes, "node", "left_anti").unionByName(
        cycle_totals
    )


@materialized
def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over edges ``(source, target, weight)``.

    Scores sum to 1. Iteration stops when the L1 change of a step is below ``tolerance``.

    Teleportation and dangling nodes contribute equally to every node. That contribution only scales
    the scores, so each step adds a constant for it and the scores are normalized at the end.

    The steps use shuffle joins, as a broadcast would collect the edges or scores again in each one.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    nodes = materialize(nodes.select("node"))
    edges = materialize(edges)
    teleport = nodes.withColumn("score", F.lit(1 / max(nodes.count(), 1)))
    hot_keys = HotKeys(edges, ["source"])
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    probability = (damping * F.col("weight") / F.col("outgoing")).alias("chance")
    transitions = materialize(
        hot_keys.join(edges, out_weights).select("source", "target", probability)
    )

    def propagate(scores: DataFrame) -> DataFrame:
        scored_edges = hot_keys.join(
            transitions, scores.withColumnRenamed("node", "source").hint("shuffle_hash")
        )
        contributions = teleport.union(
            scored_edges.select("target", F.col("score") * F.col("chance"))
        )
        return contributions.groupBy("node").agg(F.sum("score").alias("score"))

    scores = teleport
    # Each step shrinks the error by at least the damping factor, and usually by far more.
    for _ in range(
        math.ceil(math.log(tolerance * (1 - damping) / 2, damping) / _STEPS_PER_PASS)
    ):
        for _ in range(_STEPS_PER_PASS):
            scores = propagate(scores)
        scores = materialize(scores)
        comparison = (
            propagate(scores)
            .toDF("node", "next")
            .join(scores.hint("shuffle_hash"), "node")
        )
        delta = F.col("next") - F.col("score")
        l1_change, net_change = comparison.agg(
            F.sum(F.abs(delta)), F.sum(delta)
        ).first()
        if not l1_change or l1_change < tolerance:
            break
        # Rescale so that the mass lost in a step equals the teleport mass added, which totals 1.
        scores = scores.withColumn("score", F.col("score") / (1 - net_change))
    return scores.withColumn(
        "score", F.col("score") / scores.agg(F.sum("score")).scalar()
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``a`` > ``b``, dropping self-loops and duplicates."""
    ordered = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _map_to_roots(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    joined = skew_join(
        df, roots.select(F.col("node").alias(column), "root"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("root", column)).select(df.columns)


@materialized
def _find_min_ancestors(parents: DataFrame) -> DataFrame:
    """Add ``least``, the minimum node reachable by following parent edges."""
    ancestors = materialize(
        parents.withColumns({"jump": F.col("parent"), "least": F.col("parent")})
    )
    while True:
        next_hops = ancestors.select("node", "jump", "least").toDF(
            "jump", "next", "least_onward"
        )
        ancestors = materialize(
            skew_join(ancestors, next_hops, ["jump"], "left").select(
                "node",
                "parent",
                F.coalesce("next", "jump").alias("jump"),
                F.least("least", "least_onward").alias("least"),
                (F.col("least_onward") < F.col("least")).alias("fell"),
            )
        )
        if ancestors.filter("fell").isEmpty():
            return ancestors.select("node", "parent", "least")


@materialized
def _compute_forest_totals(
    jumps: DataFrame, totals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures over each subtree of a forest by pointer jumping.

    After k passes, each total covers 2**k levels and ``jumps`` points 2**k levels up.
    """
    while not jumps.isEmpty():
        propagated = (
            totals.join(jumps, "node")
            .withColumn("node", F.col("parent"))
            .drop("parent")
        )
        totals = materialize(
            totals.unionByName(propagated)
            .groupBy("node", *keys)
            .agg(*[F.sum(measure).alias(measure) for measure in measures])
        )
        doubled_jumps = skew_join(jumps, jumps.toDF("parent", "next"), ["parent"])
        jumps = materialize(doubled_jumps.select("node", F.col("next").alias("parent")))
    return totals
