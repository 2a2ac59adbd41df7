"""Build the suffix subtrees for a group of prefixes and find the repeats at their deep nodes."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ambulytics.llm.arrays import list_array, ragged_indices


class SuffixTree:
    """A word-level compacted trie over phrases, truncated at ``depth``.

    It is stored as the sorted leaves and the depth at which each diverges from the previous one.
    An internal node of depth d is a maximal run of leaves that diverge from each other at depth >= d.
    """

    def __init__(self, phrases: pa.Array, depth: int):
        symbols = _encode_phrases(phrases, depth)
        self._leaves = np.lexsort(symbols.T[::-1])
        sorted_symbols = symbols[self._leaves]
        self._branches = np.append(
            -1, (sorted_symbols[1:] != sorted_symbols[:-1]).argmax(axis=1)
        )

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of each phrase's shallowest node at ``depth`` or deeper."""
        node_ids = np.empty(len(self._leaves), np.int64)
        node_ids[self._leaves] = np.cumsum(self._branches < depth) - 1
        return node_ids


def repeats_in_group(suffixes: pa.Table, window: int, reach: int) -> pa.Table:
    """Return the word range around each suffix's start that duplicates a document with a smaller id.

    Suffixes under the same internal node match to the right for the node's depth. A second tree over the
    reversed ``before`` words extends the match to the left by up to ``reach`` words. Together they give
    the maximal repeats spanning a suffix's start; only those of at least ``window`` words are kept.
    """
    doc_id = suffixes["doc_id"].to_numpy()
    position = suffixes["position"].to_numpy()
    before = suffixes["before"].combine_chunks()
    after = suffixes["after"].combine_chunks()
    start = position.copy()
    end = position.copy()
    first_doc_id = doc_id.copy()
    for left, node_ids in enumerate(
        _iter_window_node_ids(before, after, window, reach)
    ):
        min_doc_id = _min_doc_id_per_node(node_ids, doc_id)
        is_repeat = doc_id > min_doc_id
        start[is_repeat] = position[is_repeat] - left
        end[is_repeat] = np.maximum(end[is_repeat], start[is_repeat] + window)
        first_doc_id = np.minimum(first_doc_id, min_doc_id)
    repeats = {"start": start, "end": end, "first_doc_id": first_doc_id}
    return pa.table(
        {"doc_id": doc_id, "version": suffixes["version"], **repeats}
    ).filter(start < end)


def branches_in_share(
    suffixes: pa.RecordBatch, window: int, reach: int
) -> pa.RecordBatch:
    """Build trees over any chunk of a subtree's suffixes and return the deep nodes with their ``leaves``.

    Each node carries the words and id of its leaf with the smallest ``doc_id``, and its window starts
    ``left`` words before that suffix. ``share`` identifies the chunk by its first suffix's ``serial``.
    """
    doc_id = suffixes["doc_id"].to_numpy()
    position = suffixes["position"].to_numpy()
    before = suffixes["before"]
    after = suffixes["after"]
    n_before = _count_words(before)
    n_after = _count_words(after)
    branches = []
    for left, node_ids in enumerate(
        _iter_window_node_ids(before, after, window, reach)
    ):
        rows = np.flatnonzero((n_before >= left) & (n_after >= window - left))
        rows = rows[np.lexsort((doc_id[rows], node_ids[rows]))]
        node_starts = np.flatnonzero(np.diff(node_ids[rows], prepend=-1))
        leaf_fields = (
            doc_id[rows],
            suffixes["version"].take(rows),
            position[rows] - left,
        )
        leaves = pa.StructArray.from_arrays(leaf_fields, ["doc_id", "version", "start"])
        branches.append(
            suffixes.select(["before", "after", "doc_id"])
            .take(rows[node_starts])
            .append_column("left", np.full(len(node_starts), left, np.int32))
            .append_column("share", pa.repeat(suffixes["serial"][0], len(node_starts)))
            .append_column(
                "leaves", list_array(np.append(node_starts, len(rows)), leaves)
            )
        )
    return pa.concat_batches(branches)


def graft_branches(branches: pa.Table, window: int) -> pa.Table:
    """Merge branches from all chunks by ``path`` and return the smallest ``doc_id`` under each one's node."""
    node_ids = SuffixTree(branches["path"].combine_chunks(), window).nodes(window)
    min_doc_id = _min_doc_id_per_node(node_ids, branches["doc_id"].to_numpy())
    return pa.table({"branch": branches["branch"], "first_doc_id": min_doc_id})


def repeats_in_share(branches: pa.Table, window: int) -> pa.Table:
    """Return the passages in a chunk's merged branches that duplicate a document with a smaller id.

    Overlapping or adjacent windows are merged here, so a long duplicate gives one row, not one per suffix.
    """
    leaf_lists = branches["leaves"].combine_chunks()
    min_doc_id = branches["first_doc_id"].take(leaf_lists.value_parent_indices())
    leaves = pa.Table.from_struct_array(leaf_lists.flatten()).append_column(
        "first_doc_id", min_doc_id
    )
    sort_keys = [(name, "ascending") for name in ("doc_id", "version", "start")]
    repeats = leaves.filter(pc.greater(leaves["doc_id"], min_doc_id)).sort_by(sort_keys)
    doc_id, version, start, first_doc_id = (
        column.to_numpy() for column in repeats.columns
    )
    is_start = np.ones(len(start), bool)
    is_start[1:] = (
        (doc_id[1:] != doc_id[:-1])
        | (version[1:] != version[:-1])
        | (np.diff(start) > window)
    )
    passages = {
        "doc_id": doc_id[is_start],
        "version": version[is_start],
        "start": start[is_start],
        "end": start[np.roll(is_start, -1)] + window,
        "first_doc_id": np.minimum.reduceat(first_doc_id, np.flatnonzero(is_start)),
    }
    return pa.table(passages)


def _iter_window_node_ids(
    before: pa.Array, after: pa.Array, window: int, reach: int
) -> Iterator[np.ndarray]:
    """For each left offset from 0 to ``reach``, yield ids that are equal for suffixes with matching windows."""
    forward_tree = SuffixTree(after, window)
    backward_tree = SuffixTree(before, reach)
    for left in range(reach + 1):
        yield pd.factorize(
            forward_tree.nodes(window - left) * len(after) + backward_tree.nodes(left)
        )[0]


def _min_doc_id_per_node(node_ids: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    min_by_node = np.full(len(doc_id), doc_id.max())
    np.minimum.at(min_by_node, node_ids, doc_id)
    return min_by_node[node_ids]


def _count_words(phrases: pa.Array) -> np.ndarray:
    return pc.count_substring(phrases, " ").fill_null(-1).to_numpy() + 1


def _encode_phrases(phrases: pa.Array, depth: int) -> np.ndarray:
    """Encode each phrase as a row of word ids, padded with a terminator unique to that phrase."""
    words = pc.split_pattern(phrases, " ")
    terminators = -1 - np.arange(len(phrases), dtype=np.int32)
    symbols = np.repeat(terminators[:, None], depth + 1, axis=1)
    lengths = words.value_lengths().fill_null(0).to_numpy()
    symbols[ragged_indices(lengths)] = (
        words.flatten().dictionary_encode().indices.to_numpy()
    )
    return symbols
