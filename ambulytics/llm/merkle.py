"""Fingerprint documents with Merkle trees: root hashes test equality, and differing subtrees locate edits.

A paragraph is a line plus its trailing line breaks, and its leaves are its sentences. Long sentences are
split at local minima of a rolling hash. A section ends at a blank line or after a paragraph whose digest
marks a chunk boundary, and higher levels are chunked by digest in the same way. Because boundaries are
content-defined rather than fixed-size, an insertion changes its ancestor nodes and leaves neighbouring
subtrees intact. Every character belongs to exactly one leaf, so two texts have the same root hash if and
only if they are equal.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike
from ambulytics.llm.arrays import window_hashes
from ambulytics.llm.documents import text_or_empty
from ambulytics.llm.workers import apply_chunked_udf

SENTENCE, PARAGRAPH, SECTION = range(3)

_PARAGRAPH_PATTERN = re.compile(r"[^\n]*\n[\r\n]*|[^\n]+")
_SENTENCE_PATTERN = re.compile(r"[^.!?]+[.!?]*\s*|[.!?]+\s*")
_MEAN_FANOUT = 4

_MAX_LEAF_LENGTH = 200
_HASH_WINDOW_CHARS = 8
_MIN_BOUNDARY_DISTANCE = 32

Ranges = list[tuple[int, int]]

_RANGES_SCHEMA = "array<struct<start: long, end: long>>"
_COMPARISON_SCHEMA = f"struct<fingerprint: string, likeness: double, removed: {_RANGES_SCHEMA}, added: {_RANGES_SCHEMA}>"


class Node(NamedTuple):
    """A Merkle tree node covering the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    level: int
    digest: bytes
    start: int
    end: int
    children: tuple["Node", ...] = ()

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in breadth-first order."""
        nodes = [self]
        while nodes:
            yield from nodes
            nodes = [child for node in nodes for child in node.children]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the root digest as ``fingerprint`` and the nodes at paragraph level and above as ``branches``.

    Null text is fingerprinted as an empty string. All rows and other columns are preserved.
    """
    node_fields = "level: int, digest: binary, start: long, end: long"
    tree = apply_chunked_udf(
        docs.sparkSession,
        _fingerprint_batch,
        f"struct<fingerprint: string, branches: array<struct<{node_fields}>>>",
        text=text_or_empty(),
    )
    return docs.withColumns(
        {"fingerprint": tree["fingerprint"], "branches": tree["branches"]}
    )


def find_changed_paragraphs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ranges of the paragraphs in ``new_df`` that are not in ``old_df``.

    Both inputs come from ``fingerprint_documents``. Documents are joined on id without reading their
    text. All paragraphs of a new or null id count as new, and duplicate rows in ``new_df`` produce
    duplicate output rows.
    """
    changed_docs = new_df.join(old_df, ["doc_id", "fingerprint"], "left_anti")
    old_nodes = old_df.join(changed_docs, "doc_id", "left_semi").select(
        "doc_id", F.inline("branches")
    )
    return (
        changed_docs.select("doc_id", F.inline("branches"))
        .filter(F.col("level") == PARAGRAPH)
        .join(old_nodes, ["doc_id", "digest"], "left_anti")
        .select("doc_id", "start", "end")
    )


def compare_versions(
    df: DataFrame, text: ColumnLike, other_texts: Mapping[str, ColumnLike]
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and a comparison column for each name in ``other_texts``.

    Each comparison holds the other text's ``fingerprint``, the ranges ``removed`` from ``text`` and
    ``added`` in the other text, and ``likeness``: the fraction of all characters in leaves shared by both
    trees. Deleting those ranges leaves identical texts, so a moved passage is both removed and added.

    Identical texts have likeness 1, even when empty or null. Long texts are not truncated. All rows are
    preserved, including duplicates, and existing columns with an output column's name are overwritten.
    """
    comparison_fields = "".join(
        f", other_{i}: {_COMPARISON_SCHEMA}" for i in range(len(other_texts))
    )
    result = apply_chunked_udf(
        df.sparkSession,
        _compare_batch,
        f"struct<fingerprint: string{comparison_fields}>",
        text=text_or_empty(text),
        **{
            f"other_{i}": text_or_empty(other)
            for i, other in enumerate(other_texts.values())
        },
    )
    comparisons = {name: result[f"other_{i}"] for i, name in enumerate(other_texts)}
    return df.withColumns({"fingerprint": result["fingerprint"], **comparisons})


def build_tree(text: str) -> Node:
    """Build the Merkle tree for a text and return its root."""

    def is_section_boundary(paragraph: Node) -> bool:
        return (
            _is_chunk_boundary(paragraph)
            or text.count("\n", paragraph.start, paragraph.end) > 1
        )

    paragraphs = [
        _build_parent_node(_leaves(text, *paragraph.span()))
        for paragraph in _PARAGRAPH_PATTERN.finditer(text)
    ]
    nodes = _group_nodes(paragraphs, is_section_boundary, least=1)
    while len(nodes) > 1:
        nodes = _group_nodes(nodes, _is_chunk_boundary, least=2)
    return nodes[0] if nodes else Node(SECTION, sha256().digest(), 0, 0)


def diff_trees(old_root: Node, new_root: Node) -> tuple[Ranges, Ranges]:
    """Return the ranges removed from the old tree and the ranges added in the new tree.

    Nodes are aligned in order, level by level. Only unmatched nodes are expanded, and they are compared
    only with nodes that lie between the same two matches.
    """
    removed, added = [], []
    stack = [([old_root], [new_root])]
    while stack:
        old, new = stack.pop()
        level = max(old[0].level, new[0].level) if old and new else SENTENCE
        if matches := _align_nodes(old, new):
            gaps = pairwise([(-1, -1), *matches, (len(old), len(new))])
            stack += reversed(
                [(old[i + 1 : k], new[j + 1 : m]) for (i, j), (k, m) in gaps]
            )
        elif level > SENTENCE:
            stack.append((_below(old, level), _below(new, level)))
        else:
            _extend_ranges(removed, old)
            _extend_ranges(added, new)
    return removed, added


def _align_nodes(old: list[Node], new: list[Node]) -> list[tuple[int, int]]:
    """Pair each digest's n-th occurrences and return the longest increasing subsequence of index pairs."""
    indices_by_digest = defaultdict(list)
    for new_index in reversed(range(len(new))):
        indices_by_digest[new[new_index].digest].append(new_index)
    tails, chains = [], [None]
    for old_index, node in enumerate(old):
        if indices_by_digest.get(node.digest):
            new_index = indices_by_digest[node.digest].pop()
            length = bisect_left(tails, new_index)
            tails[length : length + 1] = [new_index]
            chains[length + 1 : length + 2] = [((old_index, new_index), chains[length])]
    matches, chain = [], chains[-1]
    while chain:
        match, chain = chain
        matches.append(match)
    return matches[::-1]


def _below(nodes: list[Node], level: int) -> list[Node]:
    return (
        [child for node in nodes for child in node.children]
        if nodes[0].level == level
        else nodes
    )


def _extend_ranges(ranges: Ranges, nodes: list[Node]) -> None:
    if nodes:
        start = (
            ranges.pop()[0]
            if ranges and ranges[-1][1] == nodes[0].start
            else nodes[0].start
        )
        ranges.append((start, nodes[-1].end))


def _leaves(text: str, start: int, end: int) -> list[Node]:
    leaf_starts = []
    for sentence in _SENTENCE_PATTERN.finditer(text, start, end):
        leaf_starts += (
            _find_chunk_boundaries(sentence)
            if len(sentence[0]) > _MAX_LEAF_LENGTH
            else [sentence.start()]
        )
    spans = pairwise([*leaf_starts, end])
    return [
        Node(SENTENCE, sha256(b"\0" + text[a:b].encode()).digest(), a, b)
        for a, b in spans
    ]


def _find_chunk_boundaries(sentence: re.Match) -> list[int]:
    """Return the leaf start offsets in a long sentence. Only periodic text needs fixed-length splits."""
    radius = _MIN_BOUNDARY_DISTANCE
    code_points = np.frombuffer(sentence[0].encode("utf-32-le"), np.uint32)
    hashes = window_hashes(code_points.astype(np.uint64), _HASH_WINDOW_CHARS)
    rolling_min = sliding_window_view(hashes, radius).min(axis=1)
    local_minima = np.flatnonzero(
        hashes[radius:-radius]
        < np.minimum(rolling_min[: -radius - 1], rolling_min[radius + 1 :])
    )
    boundaries = [
        sentence.start(),
        *(local_minima + radius + sentence.start()).tolist(),
        sentence.end(),
    ]
    return [
        offset
        for start, end in pairwise(boundaries)
        for offset in range(start, end, _MAX_LEAF_LENGTH)
    ]


def _build_parent_node(children: list[Node]) -> Node:
    level = children[0].level + 1
    digest = sha256(
        b"".join([bytes([level]), *[child.digest for child in children]])
    ).digest()
    return Node(level, digest, children[0].start, children[-1].end, tuple(children))


def _is_chunk_boundary(node: Node) -> bool:
    return node.digest[0] % _MEAN_FANOUT == 0


def _group_nodes(
    nodes: list[Node], is_boundary: Callable[[Node], bool], least: int
) -> list[Node]:
    parents, children = [], []
    for node in nodes:
        children.append(node)
        if node is nodes[-1] or (len(children) >= least and is_boundary(node)):
            parents.append(_build_parent_node(children))
            children = []
    return parents


def _count_leaf_characters(root: Node) -> Counter[bytes]:
    """Return the total character count for each leaf digest."""
    char_counts: Counter[bytes] = Counter()
    for level, digest, start, end, _ in root.walk():
        if level == SENTENCE:
            char_counts[digest] = char_counts.get(digest, 0) + end - start
    return char_counts


def _fingerprint_batch(piece: pa.RecordBatch) -> list[tuple]:
    roots = map(build_tree, piece["text"].to_pylist())
    return [
        (
            root.digest.hex(),
            [node[:4] for node in root.walk() if node.level >= PARAGRAPH],
        )
        for root in roots
    ]


def _compare_batch(piece: pa.RecordBatch) -> list[tuple]:
    # Cache trees because, in a version history, one row's comparison text is the next row's base text.
    @lru_cache(maxsize=piece.num_columns)
    def get_tree_and_counts(text: str) -> tuple[Node, Counter[bytes]]:
        root = build_tree(text)
        return root, _count_leaf_characters(root)

    def compare(
        root: Node, counts: Counter[bytes], other: Node, other_counts: Counter[bytes]
    ) -> tuple:
        if root.digest == other.digest:
            return other.digest.hex(), 1.0, [], []
        shared_chars = sum(
            min(counts[digest], other_counts[digest])
            for digest in counts.keys() & other_counts.keys()
        )
        full_ranges = [[(0, tree.end)] if tree.end else [] for tree in (root, other)]
        edits = diff_trees(root, other) if shared_chars else full_ranges
        return other.digest.hex(), 2 * shared_chars / (root.end + other.end), *edits

    rows = []
    for texts in zip(*piece.to_pydict().values()):
        (root, counts), *others = map(get_tree_and_counts, texts)
        rows.append(
            (root.digest.hex(), *[compare(root, counts, *other) for other in others])
        )
    return rows
