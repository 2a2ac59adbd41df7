"""Connected components for graphs whose edges mostly lie in small, dense clusters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.llm.workers import estimate_group_count, map_groups
from ambulytics.operators.graphs import connected_components
from ambulytics.operators.skew import skew_join
from ambulytics.sources.scratch import materialize, materialized


@materialized
def label_components(links: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node in its ``component``.

    Edges are hash-partitioned by edge rather than by node, and each task contracts its partition to
    star graphs. The distributed algorithm only has to merge the centres that different tasks
    assigned to the same node.
    """
    n_tasks = estimate_group_count(links.sparkSession, links.count(), links_per_task)
    partitioned_edges = links.select(
        "a", "b", F.pmod(F.xxhash64("a", "b"), F.lit(n_tasks)).alias("task")
    )
    stars = materialize(
        map_groups(partitioned_edges, "task", _contract_edges, "node long, centre long")
    )
    min_centres = materialize(
        stars.groupBy("node").agg(F.min("centre").alias("centre"))
    )
    centre_edges = stars.toDF("node", "a").join(min_centres.toDF("node", "b"), "node")
    centre_components = connected_components(centre_edges).withColumnRenamed(
        "node", "centre"
    )
    return skew_join(min_centres, centre_components, ["centre"], "left").select(
        "node", F.coalesce("component", "centre").alias("component")
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "centre": nodes[parent]})
