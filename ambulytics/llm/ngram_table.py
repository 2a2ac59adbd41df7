"""An open-addressing hash table that interns the n-grams in a batch of text.

Linear probing is vectorized across all occurrences. XXH64 determines the initial slot, and an occurrence
matches a slot only if its bytes equal those of the slot's entry, so a collision costs one extra probe
and never merges distinct n-grams. Python-level work then runs once per slot instead of per occurrence.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ambulytics.llm.arrays import (
    LOW_BYTE_MASKS,
    Words,
    sliding_uint64,
    lengths_to_offsets,
    ragged_indices,
)

# The five XXH64 prime constants.
_P1, _P2, _P3, _P4, _P5 = map(
    np.uint64,
    (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ),
)
_STRIPE_BYTES = 32

_IS_SEPARATOR = np.array(
    [code < 0x80 and not chr(code).isalnum() for code in range(256)]
)
_EMPTY_SLOT = -1


@dataclass(frozen=True)
class Ngrams:
    """The n-grams of a batch of texts, stored as byte ranges in a buffer of space-separated words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_words: int) -> "Ngrams":
        """Extract all n-grams of 1 to ``max_words`` words, lowercasing only A-Z.

        Words are delimited by any non-alphanumeric ASCII character.
        """
        words = Words.of(texts, lower=True, is_gap=_IS_SEPARATOR.take)
        offsets = lengths_to_offsets(words.ends - words.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        data = np.full(offsets[-1], ord(" "), np.uint8)
        data[is_word_byte] = words.data[~_IS_SEPARATOR.take(words.data)]

        text_idx, word_position = ragged_indices(words.counts)
        first_word, extra_words = ragged_indices(
            np.minimum(words.counts[text_idx] - word_position, max_words)
        )
        return cls(
            data,
            offsets[first_word],
            offsets[first_word + extra_words + 1] - offsets[first_word] - 1,
            text_idx[first_word],
        )


@dataclass(frozen=True)
class NgramTable:
    """Interned n-grams: the ``slot`` of each occurrence, and the ``bucket`` and ``count`` of each slot."""

    slot: np.ndarray
    bucket: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, ngrams: Ngrams, n_buckets: int) -> "NgramTable":
        """Intern the n-grams. An n-gram's bucket is the CRC-32 of its bytes, modulo ``n_buckets``."""
        slot, table = _probe_slots(
            ngrams, xxh64(ngrams.data, ngrams.starts, ngrams.lengths)
        )
        occupied = np.flatnonzero(table != _EMPTY_SLOT)
        distinct_ngrams = _slices(
            ngrams.data, ngrams.starts[table[occupied]], ngrams.lengths[table[occupied]]
        )
        bucket = np.zeros(len(table), np.int32)
        bucket[occupied] = (
            np.fromiter(map(zlib.crc32, distinct_ngrams), np.int64, len(occupied))
            % n_buckets
        )
        return cls(slot, bucket, np.bincount(slot, minlength=len(table)))


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each byte range, with seed 0.

    Ranges shorter than one stripe, which covers nearly all n-grams, take a vectorized path.
    """
    uint64_view = sliding_uint64(data)
    hashes = _P5 + lengths.astype(np.uint64)
    short_lengths = np.where(lengths < _STRIPE_BYTES, lengths, 0)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(short_lengths >= offset + 8)
        lane = _rotate_left(uint64_view[starts[rows] + offset] * _P2, 31) * _P1
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 27) * _P1 + _P4
    tail = uint64_view[starts + (short_lengths & ~7)]
    rows = np.flatnonzero(short_lengths & 4)
    hashes[rows] = (
        _rotate_left(hashes[rows] ^ (tail[rows] & LOW_BYTE_MASKS[4]) * _P1, 23) * _P2
        + _P3
    )
    tail[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero(short_lengths & 3 > offset)
        hashes[rows] = (
            _rotate_left(
                hashes[rows] ^ (tail[rows] >> 8 * offset & LOW_BYTE_MASKS[1]) * _P5, 11
            )
            * _P1
        )
    for shift, multiplier in ((33, _P2), (29, _P3)):
        hashes = (hashes ^ hashes >> shift) * multiplier
    hashes ^= hashes >> 32

    rows = np.flatnonzero(lengths >= _STRIPE_BYTES)
    long_hashes = map(
        xxhash.xxh64_intdigest, _slices(data, starts[rows], lengths[rows])
    )
    hashes[rows] = np.fromiter(long_hashes, np.uint64, len(rows))
    return hashes


def _probe_slots(ngrams: Ngrams, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's slot and the occurrence stored in each slot. The load factor is at most 0.5."""
    n_slots = 2 << len(keys).bit_length()
    table = np.full(n_slots, _EMPTY_SLOT, np.int32)
    slot = (keys % n_slots).astype(np.int64)
    uint64_view = sliding_uint64(ngrams.data)
    pending = np.arange(len(keys))
    while len(pending):
        probed_slots = slot[pending]
        is_empty = table[probed_slots] == _EMPTY_SLOT
        table[probed_slots[is_empty]] = pending[is_empty]
        entries = table[probed_slots]
        is_match = (keys[entries] == keys[pending]) & (
            ngrams.lengths[entries] == ngrams.lengths[pending]
        )
        is_match[is_match] = _bytes_equal(
            ngrams, uint64_view, pending[is_match], entries[is_match]
        )
        pending = pending[~is_match]
        slot[pending] = (slot[pending] + 1) % n_slots
    return slot, table


def _bytes_equal(
    ngrams: Ngrams, uint64_view: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each pair of equal-length occurrences is byte-identical."""
    lengths = ngrams.lengths[left]
    pair_idx, chunk_idx = ragged_indices((lengths + 7) >> 3)
    left_chunks, right_chunks = (
        uint64_view[ngrams.starts[side][pair_idx] + 8 * chunk_idx]
        for side in (left, right)
    )
    diff_bits = (left_chunks ^ right_chunks) & LOW_BYTE_MASKS[
        np.minimum(lengths[pair_idx] - 8 * chunk_idx, 8)
    ]
    return np.bincount(pair_idx[diff_bits > 0], minlength=len(left)) == 0


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    buffer = data.tobytes()
    return [
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
