"""Executor-side array helpers for hashing, ragged arrays and vectorized word splitting."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, a bijection with full avalanche."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    windows = hashes.copy()
    for step in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += padded[step : step + len(hashes)]
    return mix64(windows)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent list index and position in that list."""
    parent_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - lengths_to_offsets(lengths)[parent_idx],
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def string_array(offsets: np.ndarray, data: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from offsets and UTF-8 bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting values at the offsets and packing each slice as bytes."""
    return string_array(offsets * values.itemsize, values.view(np.uint8)).view(
        pa.binary()
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of the texts. Inverse of ``string_array``."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into one concatenated buffer."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: (
        np.ndarray
    )  # The words of text i have indices in [offsets[i], offsets[i + 1]).

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        lower: bool = False,
        is_gap: Callable[[np.ndarray], np.ndarray] = is_space,
    ) -> "Words":
        """Split non-null texts into words, by default on ASCII whitespace; ``lower`` lowercases A-Z."""
        text_offsets, data = to_utf8_buffers(pc.ascii_lower(texts) if lower else texts)
        in_word = ~is_gap(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in eight-byte blocks."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            masked = blocks[positions] & LOW_BYTE_MASKS.take(remaining, mode="clip")
            return mix64(masked + remaining.view(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        parent_idx, block_idx = ragged_indices((lengths[long_words] - 1) >> 3)
        word_idx = long_words[parent_idx]
        byte_offset = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_block(
                self.starts[word_idx] + byte_offset, lengths[word_idx] - byte_offset
            ),
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based ids that are equal if and only if the words are."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words = string_array(boundaries, self.data).take(
            np.arange(0, len(boundaries) - 1, 2)
        )
        return words.dictionary_encode().indices.to_numpy()

    def spaced(
        self, values: np.ndarray, separator: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word values with ``separator`` around and between texts, plus each text's start offset."""
        insert_positions = np.repeat(self.offsets, len(separator))
        padding = np.tile(np.array(separator, values.dtype), len(self.offsets))
        starts = self.offsets[:-1] + len(separator) * np.arange(1, len(self.offsets))
        return np.insert(values, insert_positions, padding), starts

    def cut_out(
        self, drop_mask: np.ndarray, text_offsets: np.ndarray
    ) -> pa.StringArray:
        """Remove the masked words and their trailing delimiters from the texts at byte ``text_offsets``."""
        last_words = self.offsets[1:][self.counts > 0] - 1
        span_ends = np.append(self.starts[1:], 0)[: len(self.starts)]
        span_ends[last_words] = text_offsets[1:][self.counts > 0]
        boundaries = np.column_stack(
            [self.starts[drop_mask], span_ends[drop_mask]]
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        filtered_data = self.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        return string_array(
            text_offsets
            - lengths_to_offsets((span_ends - self.starts) * drop_mask)[self.offsets],
            filtered_data,
        )
