"""Tokenizer loading, pre-tokenization and exact BPE merging, shared by encoding and token counting.

A tokenizer is a byte-level BPE file from the ``tokenizers`` library. The library is only used to
normalize and pre-tokenize text, so that word boundaries match its own; this package applies all merges.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ambulytics.llm.arrays import binary_array, is_space, to_utf8_buffers
from ambulytics.sources.filesystem import read_bytes

# Tombstone that replaces the right symbol of a merged pair.
GONE = -1

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_PENULTIMATE_BYTES = np.array([0x80, 0x81, 0x9A, 0xA0, 0xC2], np.uint8)

_MAX_CACHED_CHUNK_LENGTH = 64
# CPython interns integers up to this value. Each larger one would take 40 bytes in a list, not 4 as in an array.
_MAX_INTERNED_INT = 256

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate a tokenizer file and broadcast it. The broadcast size depends only on the vocabulary."""
    definition = read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    _validate_settings(json.loads(definition))
    return spark.sparkContext.broadcast(definition)


class MergeTable:
    """BPE merges in rank order. Each row of ``table`` holds the left, right and merged token ids."""

    def __init__(self, table: Sequence[Sequence[int]]):
        self.table = np.array(table, np.int64).reshape(-1, 3)
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(table)
        }
        self._results = self.table[:, 2].tolist()

    def apply(self, symbols: list[int]) -> int:
        """Apply all merges in place, lowest rank and then leftmost first, and return the merge count.

        The symbols form a doubly linked list in which each merge stores its result in the left node.
        Candidate pairs are kept in a heap, with rank and position packed into one integer, and stale
        entries are skipped. This takes O(n log n) time for n symbols.
        """
        get_rank = self._ranks.get
        merged_ids = self._results
        # This sentinel sits both after the last symbol and, at index -1, before the first.
        symbols.append(GONE)
        make_links = list if len(symbols) <= _MAX_INTERNED_INT else partial(array, "i")
        next_idx = make_links(range(1, len(symbols)))
        prev_idx = make_links(range(-1, len(symbols)))
        ranks = [get_rank(left << 32 | right) for left, right in pairwise(symbols)]
        heap = [
            rank << 32 | left for left, rank in enumerate(ranks) if rank is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            entry = heappop(heap)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            if ranks[left] != rank:
                continue
            n_merges += 1
            before, right = prev_idx[left], next_idx[left]
            after = next_idx[left] = next_idx[right]
            merged = symbols[left] = merged_ids[rank]
            prev_idx[after], symbols[right], ranks[right] = left, GONE, None
            ranks[left] = rank = get_rank(merged << 32 | symbols[after])
            if rank is not None:
                heappush(heap, rank << 32 | left)
            ranks[before] = rank = get_rank(symbols[before] << 32 | merged)
            if rank is not None:
                heappush(heap, rank << 32 | before)
        symbols.pop()
        return n_merges


class Vocabulary:
    """The token ids, merges and pre-tokenizer parsed from a tokenizer file."""

    def __init__(self, definition: bytes):
        settings = json.loads(definition)
        model = settings["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = MergeTable(
            [[self.ids[part] for part in (*pair, "".join(pair))] for pair in pairs]
        )
        longest_first = map(re.escape, sorted(self.added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        empty_vocab_overrides = {
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(
            json.dumps({**settings, **empty_vocab_overrides})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def words(self, chunk: bytes) -> list[str | int]:
        """Pre-tokenize a chunk into words (one character per byte), interleaved with added token ids."""
        words: list[str | int] = []
        for i, part in enumerate(
            self._added_pattern.split(chunk.decode(errors="replace"))
        ):
            if i % 2:
                words.append(self.added[part])
            else:
                words += [word for word, _ in self._split(self._normalize(part))]
        return words


class ChunkCache:
    """Caches the per-chunk results of a function that processes batches of distinct chunks.

    When the cache is full, the newer half is evicted, since chunks seen early tend to be the frequent ones.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Sequence], max_chunks: int = 600_000
    ):
        self._compute = compute
        self._max_chunks = max_chunks
        self._known = {}

    def __call__(self, chunks: Sequence[bytes]) -> list:
        if len(self._known) > self._max_chunks:
            self._known = dict(islice(self._known.items(), self._max_chunks // 2))
        values = list(map(self._known.get, chunks))
        misses = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(misses, self._compute([chunks[i] for i in misses])):
            values[i] = value
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH:
                self._known[chunks[i]] = value
        return values


def split_distinct_chunks(
    texts: pa.Array,
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split texts at safe word boundaries: before whitespace, and between a-z and a period or comma.

    Returns the distinct chunks, each chunk's index into that list, and the offset of each text's chunks.
    """
    text_offsets, data = to_utf8_buffers(texts)
    space_splits = np.flatnonzero(is_space(data[2:]) & (data[1:-1] > 0x20)) + 2
    maybe_space = (data[space_splits - 1] >= 0x80) & np.isin(
        data[space_splits - 2], _UNICODE_SPACE_PENULTIMATE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_splits[~maybe_space]] = is_boundary[text_offsets] = True
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    ] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = binary_array(offsets, data).dictionary_encode()
    return (
        chunks.dictionary.to_pylist(),
        chunks.indices.to_numpy(),
        offsets.searchsorted(text_offsets),
    )


def _validate_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model.get("type") != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += ["add_prefix_space"] if last_step["add_prefix_space"] else []
    for token in settings["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
        unsupported += (
            ["an added token of several words"]
            if re.search(r"\s|[a-z][.,]", token["content"])
            else []
        )
    if unsupported:
        raise ValueError(
            f"the tokenizer uses what is not supported: {', '.join(sorted(set(unsupported)))}"
        )
