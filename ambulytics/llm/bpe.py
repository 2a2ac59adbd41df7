"""Speculative byte-pair encoding (BPE) and decoding.

A token sequence is the encoding of its text if and only if every adjacent pair is itself the encoding
of its own text (Berglund and van der Merwe, 2023). The encoder therefore tokenizes a batch of words by
greedy longest match, validates all adjacent pairs with vectorized operations, and falls back to
step-by-step merging only for words with an invalid pair. No shuffle is required.
"""

from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    to_utf8_buffers,
)
from ambulytics.llm.documents import text_or_empty
from ambulytics.llm.tokenizer import (
    GONE,
    ChunkCache,
    Vocabulary,
    broadcast_tokenizer,
    split_distinct_chunks,
)
from ambulytics.llm.workers import apply_chunked_udf

# Bytes that byte-level vocabularies map to themselves. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_N_CODE_POINTS = 0x110000
_NO_MERGE_RANK = np.iinfo(np.int64).max


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a column of token ``ids`` using the given tokenizer file; null or empty text yields no tokens.

    No BOS or EOS token is added, but special token strings in the text are encoded as their ids.
    Nothing is truncated, and all rows and other columns are preserved.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> pa.Array:
        return _build_codec(definition.value).encode(batch["text"])

    ids = apply_chunked_udf(
        docs.sparkSession, encode_batch, "array<int>", text=text_or_empty()
    )
    return docs.withColumn("ids", ids)


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``decoded`` text column.

    Null and unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
    """
    definition = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> pa.Array:
        return _build_codec(definition.value).decode(batch["ids"])

    decoded = apply_chunked_udf(
        encoded_df.sparkSession, decode_batch, "string", ids=F.col("ids")
    )
    return encoded_df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one UDF to avoid sending the ids back to Python."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def round_trip_batch(batch: pa.RecordBatch) -> pa.Array:
        codec = _build_codec(definition.value)
        ids = codec.encode(batch["text"])
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    result = apply_chunked_udf(
        docs.sparkSession,
        round_trip_batch,
        "struct<ids: array<int>, decoded: string>",
        text=text_or_empty(),
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class BpeCodec:
    """Batch BPE encoder and decoder that caches the encodings of frequent words."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.word_end:
            raise ValueError(
                "a vocabulary that marks word ends cannot give the text back"
            )
        self._vocabulary = vocabulary
        self.pairs = TokenPairValidator(vocabulary)
        reachable = self.pairs.reachable()
        self.trie = Trie(
            {text: id_ for text, id_ in vocabulary.ids.items() if reachable[id_]}
        )
        self._token_bytes = _token_bytes(vocabulary)
        self._of_chunks = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks, indices, offsets = split_distinct_chunks(texts)
        byte_offsets, packed = to_utf8_buffers(
            pa.array(self._of_chunks(chunks), pa.binary()).take(indices)
        )
        ids = packed.view(np.int32)
        return list_array(byte_offsets[offsets] // ids.itemsize, ids)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        unknown_id = len(self._token_bytes) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        byte_offsets, data = to_utf8_buffers(
            self._token_bytes.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        offsets = byte_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = binary_array(offsets, data).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word as packed ids by longest match, falling back to merging if a pair is invalid."""
        tokens, word_idx = self.trie.longest_matches(words)
        pair_starts = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        failed_words = word_idx[
            pair_starts[
                ~self.pairs.compatible(tokens[pair_starts], tokens[pair_starts + 1])
            ]
        ]
        encoded = binary_array(
            word_idx.searchsorted(np.arange(len(words) + 1)), tokens
        ).to_pylist()
        for index in np.unique(failed_words).tolist():
            symbols = list(map(self._vocabulary.ids.__getitem__, words[index]))
            self._vocabulary.merges.apply(symbols)
            encoded[index] = _pack_token_ids(
                [symbol for symbol in symbols if symbol != GONE]
            )
        return encoded

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        words_per_chunk = list(map(self._vocabulary.words, chunks))
        distinct_words = list(
            {
                word
                for words in words_per_chunk
                for word in words
                if isinstance(word, str)
            }
        )
        encoded = dict(zip(distinct_words, self.encode_words(distinct_words)))
        encoded.update(
            (id_, _pack_token_ids([id_])) for id_ in self._vocabulary.added.values()
        )
        return [b"".join(map(encoded.get, words)) for words in words_per_chunk]


class Trie:
    """Character trie of the tokens, supporting vectorized lookup from many start positions."""

    def __init__(self, ids: dict[str, int]):
        prefixes = {
            text[:length]: None for text in ids for length in range(1, len(text) + 1)
        }
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)} | {
            "": -1
        }
        self._edges = pd.Index(
            [node_by_prefix[p[:-1]] * _N_CODE_POINTS + ord(p[-1]) for p in prefixes]
        )
        self._token = np.array([ids.get(prefix, -1) for prefix in prefixes], np.int32)

    def longest_matches(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match and return the token ids and their word indices."""
        # No token contains a literal space, so the space after each word terminates any match.
        code_points = np.frombuffer(
            "".join(f"{word} " for word in words).encode("utf-32-le"), "<u4"
        )
        match_ids = np.zeros(len(code_points), np.int32)
        match_lengths = np.zeros(len(code_points), np.int64)
        positions = np.arange(len(code_points))
        nodes = np.full(len(code_points), -1)
        depth = 0
        while len(positions):
            nodes = self._edges.get_indexer(
                nodes * _N_CODE_POINTS + code_points[positions + depth]
            )
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depth = depth + 1
            is_token = self._token[nodes] >= 0
            match_ids[positions[is_token]], match_lengths[positions[is_token]] = (
                self._token[nodes[is_token]],
                depth,
            )

        word_offsets = lengths_to_offsets([len(word) + 1 for word in words])
        is_token_start = np.zeros(len(code_points), bool)
        positions = word_offsets[:-1]
        while len(positions := positions[match_lengths[positions] > 0]):
            is_token_start[positions] = True
            positions = positions + match_lengths[positions]
        return (
            match_ids[is_token_start],
            word_offsets.searchsorted(np.flatnonzero(is_token_start), "right") - 1,
        )


class TokenPairValidator:
    """Checks whether two adjacent tokens are the BPE encoding of their concatenated text.

    The merges that produced the two tokens are undone in reverse rank order. The pair is invalid if, at
    any step, the symbols on either side of the boundary would have merged before the merge just undone.
    """

    def __init__(self, vocabulary: Vocabulary):
        left_ids, right_ids, merged_ids = vocabulary.merges.table.T
        ranks = np.arange(len(merged_ids))
        self._size = max(vocabulary.ids.values()) + 1
        self._pairs = pd.Index(left_ids * self._size + right_ids)
        self._rank = np.append(ranks, _NO_MERGE_RANK)
        self._made, self._left, self._right = np.full((3, self._size), -1)
        self._made[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            ranks,
            left_ids,
            right_ids,
        )
        in_order = np.maximum(self._made[left_ids], self._made[right_ids]) < ranks
        if not (in_order.all() and np.array_equal(self._made[merged_ids], ranks)):
            raise ValueError(
                "each token must come from one merge, later than those of its parts"
            )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the pairs whose boundary is not crossed by a merge ranked below ``rank_limit``."""
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            boundary_merge = self._pairs.get_indexer(
                left.astype(np.int64) * self._size + right
            )
            is_valid[pair_idx] = self._rank[boundary_merge] >= rank_limit
            is_active = is_valid[pair_idx] & (
                np.maximum(self._made[left], self._made[right]) >= 0
            )
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
            # Ties merge leftmost first, so a boundary merge of equal rank also precedes the right token's.
            undo_left = self._made[left] > self._made[right]
            rank_limit = np.where(undo_left, self._made[left], self._made[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_valid

    def reachable(self) -> np.ndarray:
        """Return a mask of the token ids whose own text encodes to that same token."""
        merged_ids = np.flatnonzero(self._made >= 0)
        left_ids = self._left[merged_ids]
        right_ids = self._right[merged_ids]
        reachable = np.ones(self._size, bool)
        reachable[merged_ids] = self.compatible(
            left_ids, right_ids, self._made[merged_ids]
        )
        while (
            newly_unreachable := reachable[merged_ids]
            & ~(reachable[left_ids] & reachable[right_ids])
        ).any():
            reachable[merged_ids[newly_unreachable]] = False
        return reachable


def _pack_token_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _token_bytes(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = dict(enumerate(non_printable_bytes, start=0x100))
    bytes_by_id = {
        id_: text.translate(byte_decoder).encode("latin-1")
        for text, id_ in vocabulary.ids.items()
    }
    bytes_by_id.update((id_, text.encode()) for text, id_ in vocabulary.added.items())
    return pa.array(
        [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 2)], pa.binary()
    )


@lru_cache(maxsize=1)
def _build_codec(definition: bytes) -> BpeCodec:
    return BpeCodec(Vocabulary(definition))
