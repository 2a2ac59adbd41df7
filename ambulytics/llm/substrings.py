"""Deduplicate passages across documents using prefix-partitioned suffix trees.

A word-level suffix tree of the corpus is far too large for one machine, so it is built in parts:

1. The tree is sparse. Each window's anchor is the suffix whose leading words have the lowest hash.
   Identical windows select the same anchor, so only these suffixes, about a fifth, are needed.
2. A suffix whose leading words occur in no other document cannot be under a node that two documents
   share. Such leaves are pruned by hash, before any of their text is shuffled.
3. The rest are partitioned by prefix, and a prefix is extended one word at a time while too many
   suffixes share it. Prefixes are then assigned to groups that fit in memory.
4. Each group builds its subtrees from the actual words, and their deep nodes identify the repeats.
   A subtree that is too large even under the longest prefix is built in chunks and then merged.

Hashes only select, prune and partition suffixes, so a collision never changes what the trees find.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.llm import census
from ambulytics.llm.arrays import (
    Words,
    lengths_to_offsets,
    ragged_indices,
    mix64,
    string_array,
    to_utf8_buffers,
    window_hashes,
)
from ambulytics.llm.documents import (
    to_keyed_rows,
    evaluate_once,
    restore_rows_with_text,
    text_or_empty,
    split_words,
)
from ambulytics.llm.suffix_trees import (
    branches_in_share,
    graft_branches,
    repeats_in_group,
    repeats_in_share,
)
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

_ANCHOR_WORDS = 5
# Limit each prefix to 1 / _MIN_PREFIXES of all suffixes, regardless of corpus size.
_MIN_PREFIXES = 1_000
# Oversize the Bloom filter of hot prefixes by this factor to keep false positives rare.
_FILTER_SLACK = 8
_SAMPLES_PER_SUBTREE = 500
_TEXT_BYTES_PER_SHARD = 32 * 1024**2

_ANCHOR_DTYPE = census.record_dtype(
    doc_id=np.int64, version=np.int32, position=np.int32
)
_REPEAT_SCHEMA = "doc_id long, version int, start int, end int, first_doc_id long"
_BRANCH_SCHEMA = """before string, after string, doc_id long, left int, share long,
    leaves array<struct<doc_id: long, version: int, start: int>>"""


@in_small_batches
@materialized
def find_repeats(
    docs: DataFrame,
    window: int = 13,
    max_suffixes: int = 100_000,
    max_broadcast: int = 1_000_000,
) -> DataFrame:
    """Find the maximal passages covered by word windows that also occur under a smaller ``doc_id``.

    A passage is the zero-based word range [``start``, ``end``), and ``first_doc_id`` is the smallest
    id it duplicates. Repeats within a document, or between rows with the same id, do not count, and
    rows with a null id are ignored. ``version`` distinguishes different texts with the same id. Each
    group is limited to roughly ``max_suffixes`` leaves, and at most ``max_broadcast`` prefixes are
    broadcast. Both limits bound memory use without affecting the result. A text that is null or shorter
    than a window has no passages.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _text_version_hash("text"),
        text_or_empty().alias("text"),
    )
    anchor_words = min(_ANCHOR_WORDS, window)
    reach = window - anchor_words
    suffixes = _extract_suffixes(
        texts, _find_shared_anchors(texts, window, anchor_words), window, reach
    )
    n_suffixes = suffixes.count()
    n_groups = estimate_group_count(docs.sparkSession, 2 * n_suffixes, max_suffixes)
    max_per_prefix = min(
        max_suffixes, max(n_suffixes // _MIN_PREFIXES, _SAMPLES_PER_SUBTREE)
    )
    prefixed = _with_prefixes(suffixes, anchor_words, max_per_prefix, max_broadcast)
    local_repeats = _find_repeats_in_local_subtrees(
        prefixed.filter(~F.col("crowded")), window, reach, n_groups
    )
    split_repeats = _find_repeats_in_split_subtrees(
        prefixed.filter("crowded"), window, reach, max_suffixes
    )
    return _merge_overlapping_repeats(local_repeats.unionByName(split_repeats))


def cut_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove ``repeats`` and return each input ``row`` with ``n_words``, ``n_removed`` and ``kept_text``.

    Each passage is removed with its trailing whitespace, and the remaining text keeps its formatting.
    A null text has no words and stays null.
    """
    passages = repeats.groupBy(F.struct("doc_id", "version").alias("key")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"),
        F.sum(F.col("end") - F.col("start")).alias("n_removed"),
    )
    join_key = F.struct(
        F.col("row.doc_id").cast("long").alias("doc_id"), _text_version_hash("row.text")
    )
    deduplicated = apply_chunked_udf(
        docs.sparkSession,
        _cut_repeats_in_batch,
        "struct<text: string, n_words: long>",
        text=text_or_empty("row.text"),
        passages=F.col("passages"),
    )
    return (
        to_keyed_rows(docs)
        .withColumn("key", join_key)
        .join(passages, "key", "left")
        .withColumn("cut", deduplicated)
        .select(
            "row",
            "cut.n_words",
            F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
            F.when(F.isnotnull("row.text"), F.col("cut.text")).alias("kept_text"),
        )
    )


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove the passages found by ``find_repeats``. A full duplicate is kept with empty text."""
    return restore_rows_with_text(
        cut_repeats(docs, find_repeats(docs, window)), F.col("kept_text")
    )


def _text_version_hash(text_col: str) -> Column:
    return F.hash(text_or_empty(text_col)).alias("version")


@materialized
def _find_shared_anchors(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return each text's ``positions`` of anchors whose leading words may occur in another document."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = estimate_group_count(texts.sparkSession, n_bytes, _TEXT_BYTES_PER_SHARD)

    def pack_anchors(piece: pa.RecordBatch) -> pa.RecordBatch:
        text_idx, position, keys = _select_anchors(
            Words.of(piece["text"]), window, anchor_words
        )
        doc_fields = {
            name: piece[name].to_numpy()[text_idx] for name in ("doc_id", "version")
        }
        return census.pack(
            keys, _ANCHOR_DTYPE, n_shards, **doc_fields, position=position
        )

    def filter_shared(shard: pa.Table) -> pa.Table:
        records, shared = census.unpack(shard, _ANCHOR_DTYPE)
        return pa.table(
            {name: records[name][shared] for name in _ANCHOR_DTYPE.names[1:]}
        )

    packed = map_chunks(
        texts.select("text", "doc_id", "version"), pack_anchors, census.PACK_SCHEMA
    )
    return (
        map_groups(
            packed, "shard", filter_shared, "doc_id long, version int, position int"
        )
        .groupBy("doc_id", "version")
        .agg(F.collect_set("position").alias("positions"))
    )


def _select_anchors(
    words: Words, window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, position and hash of each window's anchor, breaking ties leftmost first."""
    hashes = window_hashes(words.hashes(), anchor_words)
    text_idx, position = ragged_indices(words.counts)
    window_min = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    for _ in range(window - anchor_words):
        window_min[:-1] = np.minimum(window_min[:-1], window_min[1:])
    is_anchor = np.zeros(len(hashes), bool)
    is_anchor[
        window_min[position + window <= words.counts[text_idx]].astype(np.uint32)
    ] = True
    return text_idx[is_anchor], position[is_anchor], mix64(hashes[is_anchor])


@materialized
def _extract_suffixes(
    texts: DataFrame, anchors: DataFrame, window: int, reach: int
) -> DataFrame:
    """Return each anchor with the words starting at it (``after``) and preceding it (``before``, reversed)."""

    def extract_context(words: Column, position: Column) -> Column:
        n_before = F.least(position, F.lit(reach))
        before = F.concat_ws(
            " ", F.reverse(F.slice(words, position - n_before + 1, n_before))
        )
        return F.struct(
            position.alias("position"),
            F.when(n_before > 0, before).alias("before"),
            F.concat_ws(" ", F.slice(words, position + 1, window)).alias("after"),
        )

    suffixes = evaluate_once(
        split_words(),
        lambda words: F.transform(
            F.sort_array("positions"), partial(extract_context, words)
        ),
    )
    join_keys = ["doc_id", "version"]
    return texts.join(anchors, join_keys).select(*join_keys, F.inline_outer(suffixes))


def _with_prefixes(
    suffixes: DataFrame, anchor_words: int, max_suffixes: int, max_broadcast: int
) -> DataFrame:
    """Add the hash of the shortest ``prefix`` that is not hot, or flag ``crowded`` if there is none.

    A prefix is hot if more than ``max_suffixes`` suffixes share it, estimated from a sample as in range
    partitioning. All suffixes are then checked against a Bloom filter of the hot prefixes; a false
    positive only makes a prefix longer than necessary. If there are too many hot prefixes to broadcast,
    every suffix uses its full-length prefix and is flagged through a single salted join.
    """
    lengths = range(1, anchor_words + 1)
    prefixes = [
        F.xxhash64(F.substring_index("after", " ", length)) for length in lengths
    ]
    sample_interval = max(1, max_suffixes // _SAMPLES_PER_SUBTREE)
    hot_prefixes = materialize(
        suffixes.filter(F.xxhash64("doc_id", "position") % sample_interval == 0)
        .select(F.explode(F.array(*prefixes)).alias("prefix"))
        .groupBy("prefix")
        .agg((F.count("*") * sample_interval > max_suffixes).alias("crowded"))
        .filter("crowded")
    )
    n_hot = hot_prefixes.count()
    if n_hot > max_broadcast:
        with_full_prefix = suffixes.withColumn("prefix", prefixes[-1])
        return skew_join(with_full_prefix, hot_prefixes, ["prefix"], "left").fillna(
            {"crowded": False}
        )
    hot_keys = hot_prefixes.select("prefix")
    candidates = [
        F.when(~might_be_in(hot_keys, prefix, _FILTER_SLACK * n_hot), prefix)
        for prefix in prefixes
    ]
    return suffixes.withColumn("prefix", F.coalesce(*candidates)).withColumn(
        "crowded", F.isnull("prefix")
    )


@materialized
def _find_repeats_in_local_subtrees(
    suffixes: DataFrame, window: int, reach: int, n_groups: int
) -> DataFrame:
    """Find the repeats around anchors whose subtrees each fit entirely in one group."""
    grouped = suffixes.withColumn("group", F.pmod("prefix", F.lit(n_groups))).drop(
        "prefix", "crowded"
    )
    return map_groups(
        grouped,
        "group",
        partial(repeats_in_group, window=window, reach=reach),
        _REPEAT_SCHEMA,
    )


@materialized
def _find_repeats_in_split_subtrees(
    suffixes: DataFrame, window: int, reach: int, max_suffixes: int
) -> DataFrame:
    """Find the repeats around anchors whose words are so common that a subtree exceeds one task.

    Such a subtree is built map-side in chunks, identified by ``share``. Each chunk's deep nodes are then
    shuffled by their full path, without their leaves, and merged. A passage repeated throughout the
    corpus therefore costs one row per chunk, which avoids hot shuffle keys.
    """
    build_branches = partial(branches_in_share, window=window, reach=reach)
    row_id = F.monotonically_increasing_id()
    numbered = suffixes.select(
        "after", "before", "doc_id", "version", "position", row_id.alias("serial")
    )
    branches = materialize(
        map_chunks(numbered, build_branches, _BRANCH_SCHEMA).withColumn(
            "branch", row_id
        )
    )
    before = F.split("before", " ")
    after = F.split("after", " ")
    left = F.col("left")
    path = F.concat_ws(
        " ", F.reverse(F.slice(before, 1, left)), F.slice(after, 1, window - left)
    )
    n_groups = estimate_group_count(
        suffixes.sparkSession, branches.count(), max_suffixes
    )
    grouped = branches.select("branch", "doc_id", path.alias("path")).withColumn(
        "group", F.pmod(F.xxhash64("path"), F.lit(n_groups))
    )
    merge_branches = partial(graft_branches, window=window)
    first_doc_ids = map_groups(
        grouped, "group", merge_branches, "branch long, first_doc_id long"
    )
    merged = branches.join(first_doc_ids, "branch").select(
        "share", "first_doc_id", "leaves"
    )
    return map_groups(
        merged, "share", partial(repeats_in_share, window=window), _REPEAT_SCHEMA
    )


def _merge_overlapping_repeats(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent repeats within each text."""
    text_window = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.groupBy("doc_id", "version", "start", "end")
        .agg(F.min("first_doc_id").alias("first_doc_id"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("after_gap").over(text_window))
        .groupBy("doc_id", "version", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .drop("passage")
    )


def _cut_repeats_in_batch(piece: pa.RecordBatch) -> pa.StructArray:
    words = Words.of(piece["text"])
    passages = piece["passages"].flatten()
    text_offsets, _ = to_utf8_buffers(piece["text"])
    passage_counts = piece["passages"].value_lengths().fill_null(0).to_numpy()
    text_idx, _ = ragged_indices(passage_counts)
    word_starts = np.append(words.starts, text_offsets[-1])
    cut_starts = word_starts[
        words.offsets[text_idx] + passages.field("start").to_numpy()
    ]
    cut_ends = word_starts[words.offsets[text_idx] + passages.field("end").to_numpy()]
    cut_ends = np.minimum(cut_ends, text_offsets[text_idx + 1])

    run_lengths = np.diff(
        np.column_stack([cut_starts, cut_ends]).ravel(),
        prepend=0,
        append=text_offsets[-1],
    )
    kept_bytes = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    removed_offsets = lengths_to_offsets(cut_ends - cut_starts)[
        lengths_to_offsets(passage_counts)
    ]
    columns = [string_array(text_offsets - removed_offsets, kept_bytes), words.counts]
    return pa.StructArray.from_arrays(columns, ["text", "n_words"])
