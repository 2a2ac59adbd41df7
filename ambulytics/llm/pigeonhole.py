"""Partition-based index for exact Jaccard similarity joins (Deng, Li, Wen and Feng, 2015).

Sets are grouped into bands by size, and each band hash-partitions the tokens into its own number of
segments. Two similar sets differ in at most H tokens, for some bound H. Allocate 0, 1 or 2 units to
each segment, H + 1 in total: by the pigeonhole principle, there is a segment in which the sets differ
by fewer tokens than it has units. Each set is therefore indexed by its subset in each segment and by
every single-token deletion of that subset. It probes one-unit segments for equal subsets, and two-unit
segments for subsets up to one token apart. Each set allocates its units to the shortest posting lists,
which avoids empty segments and boilerplate.

A pair is matched in the band of the larger set, by the probes of the smaller one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.llm.arrays import lengths_to_offsets, ragged_indices, mix64
from ambulytics.operators.key_filters import might_be_in
from ambulytics.operators.skew import skew_join
from ambulytics.sources.scratch import materialize, materialized

SIGNATURE_SCHEMA = (
    "signature long, whole boolean, node long, step byte, segment int, spare int"
)

# Each signature has separate posting lists for whole subsets and for deletions.
POSTING_LIST_KEYS = ["signature", "whole"]


@dataclass(frozen=True)
class JaccardThreshold:
    """Similarity threshold: two sets match if their intersection is at least ``percent`` of their union."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the threshold must be a percentage above 0")

    def is_met(self, overlap: Column | int, size_sum: Column | int) -> Column | bool:
        """Return whether two sets match, given their intersection size and the sum of their sizes."""
        return (100 + self.percent) * overlap >= self.percent * size_sum

    def max_difference(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two matching sets, given the sum of their sizes."""
        return size_sum * (100 - self.percent) // (100 + self.percent)

    def max_partner(self, size: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match for a set with only ``n_shared`` tokens that occur elsewhere."""
        return (100 + self.percent) * n_shared // self.percent - size


def compute_signatures(
    tokens: np.ndarray,
    size: np.ndarray,
    n_shared: np.ndarray,
    node: np.ndarray,
    threshold: JaccardThreshold,
) -> pa.RecordBatch:
    """Compute signatures for sets whose token hashes are concatenated in ``tokens``.

    Each band ends just below a power of two. A set gets signatures in its own band (``step`` 0), where
    it is indexed, and in every higher band that could contain a match. ``spare`` is the number of units
    it can skip when probing that band, out of two per segment.
    """
    max_match_size = threshold.max_partner(size, n_shared)
    base_band = np.frexp(size)[1].astype(np.int64)
    is_active, batches = np.ones(len(size), bool), []
    while is_active.any():
        band_max = 2 ** (base_band + len(batches)) - 1
        n_segments = np.where(is_active, threshold.max_difference(2 * band_max) + 1, 0)
        required_units = (
            threshold.max_difference(size + np.minimum(max_match_size, band_max)) + 1
        )
        spare_units = 2 * n_segments - np.where(
            max_match_size >= size, required_units, 0
        )

        active_tokens = tokens[np.repeat(is_active, size)]
        token_set_idx = ragged_indices(size * is_active)[0]
        subset_idx = (
            lengths_to_offsets(n_segments)[token_set_idx]
            + (active_tokens >> 1).astype(np.int64) % n_segments[token_set_idx]
        )
        set_idx, segment = ragged_indices(n_segments)
        # A subset's hash is the sum of its token hashes, so deleting a token is a subtraction.
        subset_hashes = mix64(mix64(band_max[set_idx]) + segment.astype(np.uint64))
        np.add.at(subset_hashes, subset_idx, active_tokens)

        rows = np.concatenate([np.arange(len(subset_hashes)), subset_idx])
        columns = {
            "signature": np.concatenate(
                [subset_hashes, subset_hashes[subset_idx] - active_tokens]
            ).view(np.int64),
            "whole": np.arange(len(rows)) < len(subset_hashes),
            "node": node[set_idx][rows],
            "step": np.full(len(rows), len(batches), np.int8),
            "segment": segment[rows].astype(np.int32),
            "spare": spare_units[set_idx][rows].astype(np.int32),
        }
        batches.append(pa.record_batch(columns))
        is_active = max_match_size > band_max
    return pa.concat_batches(batches)


@materialized
def matched_signatures(signed: DataFrame) -> DataFrame:
    """Return the signatures that can produce a candidate pair, with the lengths of both posting lists.

    Most signatures are deletions that match no whole subset. A Bloom filter drops them before the shuffle.
    """
    is_whole = F.col("whole")
    is_indexed = F.col("step") == 0
    subsets = materialize(signed.filter(is_whole))
    n_subsets = subsets.agg(F.approx_count_distinct("signature")).first()[0]
    deletions = signed.filter(
        ~is_whole & might_be_in(subsets.select("signature"), "signature", n_subsets)
    )
    signed = subsets.union(materialize(deletions))
    posting_counts = materialize(
        signed.groupBy("signature")
        .agg(
            F.count_if(is_indexed & is_whole).alias("n_whole"),
            F.count_if(is_indexed & ~is_whole).alias("n_deleted"),
            ((F.count("*") > 1) & F.bool_or(is_whole) & F.bool_or(is_indexed)).alias(
                "matched"
            ),
        )
        .filter("matched")
        .drop("matched")
    )
    return skew_join(signed, posting_counts, ["signature"])


def build_postings(matched: DataFrame) -> DataFrame:
    """Build the inverted index of the nodes in each posting list."""
    return matched.filter(F.col("step") == 0).select(*POSTING_LIST_KEYS, "node")


def select_probes(matched: DataFrame) -> DataFrame:
    """Select the posting lists each node must probe after skipping its ``spare`` most expensive units.

    A unit's cost is the number of postings it would scan. A segment's second unit requires the first,
    so when the second is cheaper, both are assigned their mean cost.
    """

    def make_probe(unit: int, whole: bool, cost: Column) -> Column:
        return F.struct(
            F.lit(unit).alias("unit"), F.lit(whole).alias("whole"), cost.alias("cost")
        )

    n_whole = F.col("n_whole")
    n_self_matches = (F.col("step") == 0).cast("int")
    subset_probes = F.array(
        make_probe(1, True, n_whole - n_self_matches),
        make_probe(2, False, F.col("n_deleted")),
    )
    candidate_probes = F.when(F.col("whole"), subset_probes).otherwise(
        F.array(make_probe(2, True, n_whole))
    )

    segment_window = Window.partitionBy("node", "step", "segment")
    total_cost = F.sum("cost").over(segment_window)
    first_unit_cost = F.sum(
        F.when(F.col("unit") == 1, F.col("cost")).otherwise(0)
    ).over(segment_window)
    first_unit_cost = F.least(first_unit_cost, total_cost / 2)
    rank_window = Window.partitionBy("node", "step").orderBy(
        F.desc("price"), "segment", F.desc("unit")
    )
    return (
        matched.repartition("node")
        .select(
            "signature", "node", "step", "segment", "spare", F.inline(candidate_probes)
        )
        .withColumn(
            "price",
            F.when(F.col("unit") == 1, first_unit_cost).otherwise(
                total_cost - first_unit_cost
            ),
        )
        .withColumn("rank", F.dense_rank().over(rank_window))
        .filter((F.col("rank") > F.col("spare")) & (F.col("cost") > 0))
        .select(*POSTING_LIST_KEYS, "node")
    )
