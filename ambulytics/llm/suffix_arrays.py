"""An enhanced suffix array over a sequence of symbols, used to find maximal runs.

Implements Stoye and Gusfield's search for branching tandem repeats, as adapted to suffix arrays by
Abouelhoda, Kurtz and Ohlebusch. No tree is built: each LCP interval is stored as a pair of bounds.
"""

from collections.abc import Iterator

import numpy as np

from ambulytics.llm.arrays import lengths_to_offsets, ragged_indices

_TESTS_AT_ONCE = 2**20


class SuffixArray:
    """A suffix array (``suffixes``) with its inverse (``rank``) and longest common prefix array (``lcp``).

    The last symbol must be a unique sentinel. ``lcp[k]`` compares ranks k - 1 and k, and is 0 at both
    ends. Suffixes are sorted by prefix doubling, and each level's ranks are kept to compare substrings.
    """

    def __init__(self, symbols: np.ndarray):
        self.suffixes = np.arange(len(symbols))
        self.rank = np.zeros(len(symbols), np.int32)
        self._ranks_by_level: list[np.ndarray] = []
        tied = self._sort(np.arange(len(symbols)), symbols)
        while len(tied):
            starts = self.suffixes[tied]
            width = 1 << len(self._ranks_by_level)
            self._ranks_by_level.append(self.rank.copy())
            tied = self._sort(
                tied,
                self.rank[starts].astype(np.int64) << 32 | self.rank[starts + width],
            )

        sorted_symbols = symbols[self.suffixes]
        boundaries = np.flatnonzero(sorted_symbols[1:] == sorted_symbols[:-1]) + 1
        self.lcp = np.zeros(len(symbols) + 1, np.int32)
        self.lcp[boundaries] = self.common_after(
            self.suffixes[boundaries - 1], self.suffixes[boundaries]
        )

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of distinct positions."""
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks_by_level))):
            length += (ranks[left + length] == ranks[right + length]) * (1 << level)
        return length

    def common_before(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before each pair of positions."""
        length = np.zeros(len(earlier), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks_by_level))):
            lookback = length + (1 << level)
            matches = ranks.take(earlier - lookback, mode="clip") == ranks.take(
                later - lookback, mode="clip"
            )
            length = np.where(matches & (lookback <= earlier), lookback, length)
        return length

    def children(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``(start, boundary, end)`` ranks for every child of an LCP interval except the last.

        The child spans [start, boundary) and its later siblings span [boundary, end). The interval's
        depth is ``lcp[boundary]``.
        """
        boundary = np.flatnonzero(self.lcp)
        depth = self.lcp[boundary]
        start = boundary.copy()
        end = boundary + 1
        sparse_table = [self.lcp]
        while sparse_table[-1].any():
            width = 1 << len(sparse_table) - 1
            sparse_table.append(
                np.minimum(sparse_table[-1], np.roll(sparse_table[-1], -width))
            )
        for level, range_min in reversed(list(enumerate(sparse_table[:-1]))):
            start -= (range_min.take(start - (1 << level), mode="clip") > depth) * (
                1 << level
            )
            end += (range_min[end] >= depth) * (1 << level)
        return start - 1, boundary, end

    def _sort(self, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes at the ``tied`` ranks by ``keys`` and return the ranks that are still tied."""
        order = np.argsort(keys)
        starts = self.suffixes[tied][order]
        keys = keys[order]
        is_first = np.ones(len(tied) + 1, bool)
        is_first[1:-1] = keys[1:] != keys[:-1]
        self.suffixes[tied] = starts
        self.rank[starts] = np.maximum.accumulate(tied * is_first[:-1])
        return tied[~(is_first[:-1] & is_first[1:])]


def find_branching_squares(index: SuffixArray) -> Iterator[np.ndarray]:
    """Yield the starts and periods of the squares (tandem repeats) that cannot be rotated right.

    The two halves of such a square start in different children of an LCP interval whose depth equals
    the period. Each child is compared with its later siblings by scanning only the smaller side and
    looking up its partners' ranks, so each suffix is scanned at most log n times.
    """
    start, boundary, end = index.children()
    child_is_smaller = boundary - start <= end - boundary
    scan_start, scan_size = np.where(
        child_is_smaller, [start, boundary - start], [boundary, end - boundary]
    )
    low, high = np.where(child_is_smaller, [boundary, end], [start, boundary])
    batch_splits = (
        np.flatnonzero(np.diff(lengths_to_offsets(scan_size)[:-1] // _TESTS_AT_ONCE))
        + 1
    )
    for batch in np.split(np.arange(len(boundary)), batch_splits):
        child_idx, offset = ragged_indices(scan_size[batch])
        child_idx = batch[child_idx]
        position = index.suffixes[scan_start[child_idx] + offset]
        depth = index.lcp[boundary[child_idx]]
        for partner in (position - depth, position + depth):
            rank = index.rank.take(partner, mode="clip")
            is_square = (
                (partner >= 0) & (low[child_idx] <= rank) & (rank < high[child_idx])
            )
            yield np.array([np.minimum(position, partner)[is_square], depth[is_square]])


def find_maximal_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and smallest period of every run spanning at least two periods.

    Results are sorted by start and period. Each branching square ends a run, and rotating it left as
    far as possible gives the start. Squares whose period is a multiple of the smallest cover the same
    span, so they are deduplicated.
    """
    index = SuffixArray(symbols)
    square_start, period = np.hstack(list(find_branching_squares(index)))
    start = square_start - index.common_before(square_start, square_start + period)
    end = square_start + 2 * period
    order = np.lexsort((period, start))
    _, unique_idx = np.unique((start << 32 | end)[order], return_index=True)
    run_idx = order[np.sort(unique_idx)]
    return start[run_idx], (end - start)[run_idx], period[run_idx]
