"""Find near duplicates with an exact Jaccard similarity join on word shingles.

Identical texts are first collapsed into one equivalence class. Counting the shingles unique to each
class then bounds its overlap with any other class and prunes those that cannot match. The remaining
candidates go into the pigeonhole index, and every link is verified against the actual words.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.llm import census, pigeonhole
from ambulytics.llm.arrays import (
    Words,
    binary_array,
    lengths_to_offsets,
    ragged_indices,
    mix64,
    window_hashes,
)
from ambulytics.llm.components import label_components
from ambulytics.llm.documents import to_keyed_rows, row_key, text_or_empty
from ambulytics.llm.pigeonhole import POSTING_LIST_KEYS, JaccardThreshold
from ambulytics.llm.verification import build_sketches, verified_links
from ambulytics.llm.workers import (
    estimate_group_count,
    in_small_batches,
    map_groups,
    map_chunks,
    apply_chunked_udf,
)
from ambulytics.operators.key_filters import might_be_in
from ambulytics.operators.skew import skew_join
from ambulytics.sources.scratch import materialize, materialized

_SHINGLES_PER_SHARD = 2_000_000
_SHINGLE_DTYPE = census.record_dtype(text=np.uint16)


@dataclass(frozen=True)
class JaccardIndex:
    """A corpus indexed for a similarity self-join; see ``index_documents``.

    ``members`` has one row per input row. ``classes`` has one row per distinct text, with its
    ``digest``, its representative ``first_id`` and its ``node`` in the index. Each probed posting list
    is identified by its most representative node, the ``leader``. ``meetings`` pairs that leader with
    every ``node`` that probes the list or is in it, so any two linked nodes share a leader.
    """

    width: int
    threshold: JaccardThreshold
    tile_bytes: int
    members: DataFrame
    classes: DataFrame
    texts: DataFrame
    meetings: DataFrame

    def components(self) -> DataFrame:
        """Return each row's ``n_shingles`` and ``component_id``, the smallest id in its component.

        ``group`` distinguishes components even when their ids are null or equal; it is null for a
        text without words.

        Nodes are first compared only with their leaders, which connects a group of near duplicates in
        linear time. Nodes left outside a leader's component are then compared with all its candidates.
        """
        node, leader = F.col("node"), F.col("leader")
        leader_clusters = self._by_leader(seeks=node == leader).withColumn(
            "clusters", _empty_node_array()
        )
        initial_labels = label_components(self._verified(leader_clusters))
        extra_links = self._verified(
            _with_all_clusters(self._with_outsiders(initial_labels))
        )
        labels = label_components(
            initial_labels.toDF("a", "b").union(extra_links.select("a", "b"))
        )

        linked_classes = self.classes.join(labels, "node")
        min_ids = linked_classes.groupBy("component").agg(
            F.min("first_id").alias("least_id")
        )
        groups = (
            self.classes.where(F.col("n_shingles") > 0)
            .join(skew_join(labels, min_ids, ["component"]), "node", "left")
            .select(
                "digest",
                "least_id",
                "first_id",
                F.coalesce("component", node).alias("group"),
            )
        )
        return skew_join(self.members, groups, ["digest"], "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("least_id", "first_id", "doc_id").alias("component_id"),
            "group",
            "key",
        )

    def links(self) -> DataFrame:
        """Return all links between distinct texts as ``first_id``, ``other_id`` and ``jaccard``.

        Unlike ``components``, this is quadratic in the size of a group of near duplicates.
        """
        clusters = _with_all_clusters(self._by_leader(seeks=F.lit(True)))
        ids = self.classes.select("node", "first_id")
        return (
            self._verified(clusters, spanning=False)
            .join(ids.toDF("a", "id_a"), "a")
            .join(ids.toDF("b", "id_b"), "b")
            .withColumn("ids", F.array_sort(F.array("id_a", "id_b")))
            .select(
                F.col("ids")[0].alias("first_id"),
                F.col("ids")[1].alias("other_id"),
                "jaccard",
            )
        )

    def membership(self) -> DataFrame:
        """Map each row's ``doc_id`` to the ``first_id`` that represents its text in ``links``."""
        representatives = self.classes.select("digest", "first_id")
        return skew_join(self.members, representatives, ["digest"]).select(
            "doc_id", "first_id"
        )

    def _verified(self, clusters: DataFrame, spanning: bool = True) -> DataFrame:
        settings = self.width, self.threshold, self.tile_bytes
        return verified_links(clusters, self.texts, *settings, spanning)

    def _by_leader(self, seeks: Column) -> DataFrame:
        """Build one cluster per leader, with every node starting in its own component."""
        return self.meetings.withColumns(
            {
                "cluster": F.col("leader"),
                "seeks": seeks,
                "component": F.col("node"),
                "met": _empty_node_array(),
            }
        )

    def _with_outsiders(self, labels: DataFrame) -> DataFrame:
        """Cluster ``meetings`` by the leader's component, keeping leaders with a node outside it."""
        leader_labeled = skew_join(
            self.meetings, labels.toDF("leader", "cluster"), ["leader"], "left"
        )
        labeled_pairs = materialize(
            leader_labeled.join(labels, "node", "left")
            .withColumn("cluster", F.coalesce("cluster", "leader"))
            .withColumn("component", F.coalesce("component", "node"))
            .withColumn("seeks", F.col("component") != F.col("cluster"))
        )
        unresolved_leaders = labeled_pairs.where("seeks").select("leader").distinct()
        compared_leaders = (
            labeled_pairs.where("seeks")
            .groupBy("node")
            .agg(F.collect_set("leader").alias("met"))
        )
        return (
            skew_join(labeled_pairs, unresolved_leaders, ["leader"])
            .drop("leader")
            .distinct()
            .join(compared_leaders, "node", "left")
            .withColumn("met", F.coalesce("met", _empty_node_array()))
        )


@in_small_batches
def index_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, tile_bytes: int = 2 * 1024**2
) -> JaccardIndex:
    """Index documents to find pairs whose shingle sets have at least ``percent`` Jaccard similarity.

    A text's shingles are its distinct runs of ``width`` words, with A-Z lowercased. A shorter text is
    a single shingle. A text without words has no shingles and matches nothing, not even its duplicates.
    Links depend only on the text: rows with a null id are included, and a shared id creates no link.
    ``tile_bytes`` sets how much text one task verifies at a time, and does not affect the result.
    """
    threshold = JaccardThreshold(percent)
    text = text_or_empty()

    def count_shingles(piece: pa.RecordBatch) -> np.ndarray:
        return shingle_hashes(piece["text"], width)[1]

    members = materialize(
        docs.select(
            row_key(docs).alias("key"),
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.xxhash64(text).alias("text_hash"),
            apply_chunked_udf(
                docs.sparkSession, count_shingles, "long", text=text
            ).alias("n_shingles"),
        )
    )
    classes = materialize(
        members.groupBy("digest", "text_hash", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    hashed = docs.select(
        text.alias("text"), F.xxhash64(text).alias("text_hash"), "doc_id"
    )
    texts = _fetch_class_texts(
        hashed, _find_candidate_classes(hashed, classes, width, threshold), width
    )

    def compute_chunk_signatures(piece: pa.RecordBatch) -> pa.RecordBatch:
        shared_and_nodes = piece["shared"].to_numpy(), piece["node"].to_numpy()
        return pigeonhole.compute_signatures(
            *shingle_hashes(piece["text"], width), *shared_and_nodes, threshold
        )

    matched = pigeonhole.matched_signatures(
        map_chunks(
            texts.select("text", "shared", "node"),
            compute_chunk_signatures,
            pigeonhole.SIGNATURE_SCHEMA,
        )
    )
    leader_pairs = _join_probes_to_postings(matched, texts, threshold)
    return JaccardIndex(
        width, threshold, tile_bytes, members, classes, texts, leader_pairs
    )


@materialized
def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``JaccardIndex.components`` for the documents without retaining the index."""
    return index_documents(docs, width, percent).components()


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each group, plus each distinct row without words.

    Only rows that might be dropped are shuffled.
    """
    groups = near_duplicate_groups(docs, width, percent)
    ungrouped_key = F.when(F.isnull("group"), F.col("key"))
    min_key = F.min(F.struct(F.isnull("doc_id").alias("nameless"), "key"))["key"]
    retained_keys = materialize(
        groups.groupBy("group", ungrouped_key).agg(min_key.alias("key")).select("key")
    )
    duplicate_keys = materialize(
        groups.select("key").exceptAll(retained_keys).distinct()
    )
    rows = to_keyed_rows(docs)
    may_be_duplicate = might_be_in(duplicate_keys, "key", duplicate_keys.count())
    deduplicated = (
        rows.where(may_be_duplicate)
        .dropDuplicates(["key"])
        .join(retained_keys, "key", "left_semi")
    )
    return rows.where(~may_be_duplicate).union(deduplicated).select("row.*")


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct shingles, and the count per text."""
    words = Words.of(texts, lower=True)
    hashes, starts = words.spaced(words.hashes(), [0] * (width - 1))
    text_indices, positions = ragged_indices(
        np.maximum(words.counts - width + 1, words.counts > 0)
    )
    shingles = window_hashes(hashes, width)[starts[text_indices] + positions]
    is_first = (
        ~pd.Series(shingles + mix64(np.arange(len(texts)))[text_indices])
        .duplicated()
        .to_numpy()
    )
    return shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def _empty_node_array() -> Column:
    return F.array().cast("array<long>")


def _with_all_clusters(clusters: DataFrame) -> DataFrame:
    """Add the set of ``clusters`` each node is in. Its size is bounded by the node's signature count."""
    return clusters.withColumn(
        "clusters", F.collect_set("cluster").over(Window.partitionBy("node"))
    )


@materialized
def _find_candidate_classes(
    hashed: DataFrame, classes: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return the classes that may have a match; ``shared`` bounds their shingles that occur elsewhere.

    A record identifies its text by an index within its chunk, and is regrouped by chunk to be counted.
    Unique shingles can only be undercounted, as happens for duplicated texts, so no link is missed.
    """
    total_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    n_shards = estimate_group_count(
        hashed.sparkSession, total_shingles, _SHINGLES_PER_SHARD
    )
    schema = f"{census.PACK_SCHEMA}, piece long, texts binary"
    pack_chunk = partial(_pack_shingles, width=width, n_shards=n_shards)
    with_row_ids = hashed.select(
        "text", "text_hash", F.monotonically_increasing_id().alias("place")
    )
    unique_shingles = map_groups(
        map_chunks(with_row_ids, pack_chunk, schema),
        "shard",
        _filter_unique_shingles,
        schema,
    )
    unique_counts = map_groups(
        unique_shingles, "piece", _count_unique_shingles, "text_hash long, own long"
    )
    size = F.col("n_shingles")
    shared = F.col("shared")
    return (
        classes.join(
            unique_counts.groupBy("text_hash").agg(F.min("own").alias("own")),
            "text_hash",
            "left",
        )
        .withColumn("shared", size - F.zeroifnull("own"))
        .where((size > 0) & threshold.is_met(shared, size + shared))
        .select("first_id", "text_hash", "node", size.alias("size"), "shared")
    )


def _pack_shingles(piece: pa.RecordBatch, width: int, n_shards: int) -> pa.RecordBatch:
    """Pack a chunk's shingles by shard. The first row also holds the chunk's text hashes in ``texts``.

    The chunk id is derived from the chunk's position and texts, so a retried task that splits its
    input differently cannot mix up the counts of different chunks.
    """
    text_hashes, first_indices = np.unique(
        piece["text_hash"].to_numpy(), return_index=True
    )
    shingles, sizes = shingle_hashes(piece["text"].take(first_indices), width)
    packs = census.pack(
        shingles, _SHINGLE_DTYPE, n_shards, text=np.repeat(np.arange(len(sizes)), sizes)
    )
    id_parts = np.append(text_hashes, piece["place"][0].as_py())
    chunk_ids = np.full(packs.num_rows, mix64(id_parts).sum()).view(np.int64)
    texts = [
        None if row_index else text_hashes.tobytes()
        for row_index in range(packs.num_rows)
    ]
    return packs.append_column("piece", chunk_ids).append_column(
        "texts", pa.array(texts, pa.binary())
    )


def _filter_unique_shingles(shard: pa.Table) -> pa.Table:
    """Reduce each pack to the text indices of the records whose shingle is unique in the corpus."""
    records, is_shared = census.unpack(shard, _SHINGLE_DTYPE)
    offsets = (
        lengths_to_offsets(pc.binary_length(shard["records"]).to_numpy())
        // _SHINGLE_DTYPE.itemsize
    )
    unique_records = binary_array(
        lengths_to_offsets(~is_shared)[offsets], records["text"][~is_shared]
    )
    return shard.set_column(1, "records", unique_records)


def _count_unique_shingles(piece: pa.Table) -> pa.Table:
    text_hashes = np.frombuffer(pc.first(piece["texts"]).as_py() or b"", np.int64)
    text_indices = np.frombuffer(
        b"".join(piece["records"].to_pylist()), _SHINGLE_DTYPE["text"]
    )
    counts = np.bincount(text_indices, minlength=len(text_hashes))[: len(text_hashes)]
    return pa.table({"text_hash": text_hashes, "own": counts})


@materialized
def _fetch_class_texts(hashed: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """Fetch and sketch each class's text, joining by id so that duplicate texts cause no skew."""

    def compute_sketches(piece: pa.RecordBatch) -> pa.Array:
        return build_sketches(*shingle_hashes(piece["text"], width))

    sketch = apply_chunked_udf(
        hashed.sparkSession, compute_sketches, "binary", text=F.col("text")
    )
    rows = hashed.select(F.struct("doc_id", "text_hash").alias("row"), "text")
    representatives = classes.withColumn(
        "row", F.struct(F.col("first_id").alias("doc_id"), "text_hash")
    )
    return (
        rows.where(might_be_in(representatives.select("row"), "row", classes.count()))
        .join(representatives, "row")
        .dropDuplicates(["row"])
        .select("node", "size", "shared", "text")
        .withColumns({"n_bytes": F.octet_length("text"), "sketch": sketch})
    )


@materialized
def _join_probes_to_postings(
    matched: DataFrame, texts: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Pair each probed list's leader with its probes and the postings that may match the smallest probe."""
    probing, node, size, shared = map(F.col, ("probing", "node", "size", "shared"))
    entries = materialize(
        pigeonhole.select_probes(matched)
        .withColumn("probing", F.lit(True))
        .union(pigeonhole.build_postings(matched).withColumn("probing", F.lit(False)))
        .join(texts.select(node, size, shared), "node")
    )
    # The hash breaks ties consistently across posting lists, so the same texts get the same leader.
    leader_score = shared / size + F.hash(node) / 2**52
    posting_lists = entries.groupBy(POSTING_LIST_KEYS).agg(
        F.min(F.when(probing, size)).alias("smallest"),
        F.max_by(node, leader_score).alias("leader"),
    )
    may_link = threshold.is_met(shared, size + F.col("smallest"))
    return (
        skew_join(entries, posting_lists.dropna(), POSTING_LIST_KEYS)
        .where(probing | may_link | (node == F.col("leader")))
        .select("leader", node)
        .distinct()
    )
