"""Greedy, priority-ordered matching of applicants to hosts with limited capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.functions.windows import running_count, running_sum
from ambulytics.operators.ranking import first_per_key
from ambulytics.operators.skew import HotKeys
from ambulytics.sources.scratch import materialize, materialized


@materialized
def match_greedily(pairs: DataFrame, capacity: int) -> DataFrame:
    """Return the (``applicant``, ``host``) pairs that a sequential greedy matching would accept.

    Input pairs must be distinct. They are ordered by ascending ``priority``, then by applicant and host.
    A pair is accepted unless its applicant is already matched or its host is at capacity.

    Because both sides rank by the same order, the result is the unique stable matching, which deferred
    acceptance computes in parallel. Each applicant applies to their best remaining host. A host over
    capacity rejects its first excess applicant and all of its later pairs. This repeats until there are no
    rejections, so the number of iterations is the length of the longest chain of displaced applicants.
    """
    pairs = materialize(pairs)
    hot_keys = HotKeys(pairs, ["host"])
    while True:
        applications = materialize(
            first_per_key(pairs, ["applicant"], ["priority", "host"])
        )
        rejections = materialize(_find_first_rejected(applications, capacity))
        if rejections.isEmpty():
            return applications
        is_eligible = F.isnull("refused") | (
            F.struct("priority", "applicant") < F.col("refused")
        )
        pairs = materialize(
            hot_keys.join(pairs, rejections, "left").filter(is_eligible).drop("refused")
        )


def _find_first_rejected(applications: DataFrame, capacity: int) -> DataFrame:
    """Return the first rejected application for each host that is over capacity.

    Only applicants at the priority level where the host exceeds its capacity are sorted.
    """
    group_keys = ["host", "priority"]
    cutoff_levels = (
        applications.groupBy(group_keys)
        .count()
        .withColumn(
            "room",
            capacity - running_sum("count", ["host"], ["priority"]) + F.col("count"),
        )
        .filter(F.col("room").between(0, F.col("count") - 1))
    )
    return (
        applications.join(cutoff_levels, group_keys)
        .withColumn("place", running_count(group_keys, ["applicant"]))
        .filter(F.col("place") == F.col("room") + 1)
        .select("host", F.struct("priority", "applicant").alias("refused"))
    )
