"""An FM-index over integer symbols with vectorized batch queries.

The index stores the Burrows-Wheeler transform (BWT) as a bit-packed wavelet tree and the longest common prefix (LCP)
array as bytes. It stores neither the text nor the suffix array. Matching statistics follow Ohlebusch, Gog and Kügel,
"Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text Indexes" (2010).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wayfeed.llm.arrays import run_start_mask

MAX_DEPTH = 255
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A level-wise wavelet tree, least significant bit first, with a cumulative popcount per 64 bits for rank queries."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.largest = int(symbols.max(initial=0))
        self._levels = []
        for level in range(self.largest.bit_length()):
            is_set = ((symbols >> level) & 1).astype(bool)
            padded = np.append(is_set, np.zeros(64 - len(is_set) % 64, bool))
            bits = np.packbits(padded, bitorder="little").view("<u8")
            counts = np.bitwise_count(bits)
            self._levels.append(
                (
                    bits,
                    np.cumsum(counts, dtype=np.int32) - counts,
                    len(is_set) - int(counts.sum()),
                )
            )
            symbols = symbols[
                np.concatenate([np.flatnonzero(~is_set), np.flatnonzero(is_set)])
            ]

    @property
    def nbytes(self) -> int:
        """Memory usage of the tree in bytes."""
        return sum(bits.nbytes + counts.nbytes for bits, counts, _ in self._levels)

    def sorted_place(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of all smaller symbols plus that of equal symbols before each position."""
        for level, (bits, counts, num_zeros) in enumerate(self._levels):
            blocks = places >> 6
            rank1 = counts[blocks] + np.bitwise_count(
                bits[blocks] & _LOW_BIT_MASKS[places & 63]
            )
            places = places - rank1
            places += ((symbols >> level) & 1) * (num_zeros + rank1 - places)
        return places


class MinSegmentTree:
    """A range-minimum segment tree over bytes, used to find the nearest value below a threshold."""

    def __init__(self, values: np.ndarray) -> None:
        self._leaves = width = 1 << len(values).bit_length()
        self._nodes = np.zeros(2 * width, np.uint8)
        self._nodes[width : width + len(values)] = values
        while width > 1:
            children = self._nodes[width : 2 * width]
            width = width // 2
            self._nodes[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self._nodes[places + self._leaves]

    @property
    def nbytes(self) -> int:
        """Memory usage of the tree in bytes."""
        return self._nodes.nbytes

    def nearest_below(
        self, places: np.ndarray, thresholds: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find the nearest value below the threshold for each position, and return its index.

        The search includes the position itself and moves left (``direction=-1``) or right (``direction=1``).
        """
        nodes = places + self._leaves
        near_child = int(direction < 0)
        ascending = np.flatnonzero(self._nodes[nodes] >= thresholds)
        while len(ascending):
            adjacent = nodes[ascending] + direction
            nodes[ascending] = adjacent >> ((adjacent & 1) == near_child)
            ascending = ascending[
                self._nodes[nodes[ascending]] >= thresholds[ascending]
            ]
        descending = np.flatnonzero(nodes < self._leaves)
        while len(descending):
            children = 2 * nodes[descending] + near_child
            nodes[descending] = children + direction * (
                self._nodes[children] >= thresholds[descending]
            )
            descending = descending[nodes[descending] < self._leaves]
        return nodes - self._leaves


class Matches(NamedTuple):
    """The match length and the first row of the match's suffix array interval, for each query position.

    Two matches of equal length are the same sequence if and only if they have the same row.
    """

    lengths: np.ndarray
    rows: np.ndarray


class FMIndex:
    """An index of the sequences ``symbols[bounds[i]:bounds[i + 1]]`` for matches of up to ``depth`` symbols.

    Symbols must be positive. A zero sentinel terminates each sequence, so matches never cross sequence boundaries.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, depth: int) -> None:
        if not 1 <= depth <= MAX_DEPTH:
            raise ValueError(f"The depth must lie between 1 and {MAX_DEPTH}")
        text = np.insert(symbols, bounds[1:], 0)
        suffix_array, prefix_ranks = _build_suffix_array(text, depth.bit_length())
        self._depth, self._rows = depth, len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._common = MinSegmentTree(
            np.r_[0, np.minimum(_build_lcp_array(suffix_array, prefix_ranks), depth), 0]
        )

    @property
    def nbytes(self) -> int:
        """Memory usage of the index in bytes."""
        return self._transform.nbytes + self._common.nbytes

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_count: np.ndarray | int = 1
    ) -> Matches:
        """Find the longest match starting at each position that occurs at least ``min_count`` times in the index.

        Runs backward search on all sequences in lockstep. Each step extends a match by the preceding symbol
        or, if that fails, truncates it to the longest prefix with a wider suffix array interval.
        """
        matches = Matches(
            np.zeros(len(symbols), np.uint8), np.zeros(len(symbols), np.int32)
        )
        starts = bounds[:-1]
        positions = bounds[1:] - 1
        min_count = np.broadcast_to(min_count, len(bounds) - 1)
        lengths = np.zeros(len(starts), np.int64)
        intervals = np.repeat([[0], [self._rows]], len(starts), axis=1)
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            min_count = min_count[active]
            lengths = lengths[active]
            intervals = intervals.take(active, axis=1)
            query_symbols = symbols[positions]
            extended = self._transform.sorted_place(query_symbols, intervals)
            can_extend = (extended[1] - extended[0] >= min_count) & (
                query_symbols <= self._transform.largest
            )
            done = np.flatnonzero(can_extend | (lengths == 0))

            truncated = np.flatnonzero(~can_extend | (lengths == self._depth))
            lengths = np.where(
                can_extend,
                np.minimum(lengths + 1, self._depth),
                self._common[intervals].max(axis=0),
            )
            intervals = np.where(can_extend, extended, intervals)
            intervals[:, truncated] = self._widen(
                intervals[:, truncated], lengths[truncated]
            )
            matches.lengths[positions[done]], matches.rows[positions[done]] = (
                lengths[done],
                intervals[0, done],
            )
            positions[done] -= 1
        return matches

    def _widen(self, intervals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expand each suffix array interval to all rows that share its first ``lengths`` symbols."""
        low, high = np.where(lengths > 0, intervals, [[0], [self._rows]])
        min_lcp = np.maximum(lengths, 1)
        return np.stack(
            [
                self._common.nearest_below(low, min_lcp, -1),
                self._common.nearest_below(high, min_lcp, 1),
            ]
        )


def _build_suffix_array(
    text: np.ndarray, num_levels: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, along with the ranks of the prefixes of length 1, 2, 4, etc.

    Each zero is treated as a unique sentinel. Each round sorts only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(text))
    ranks = np.zeros(len(text), np.int32)
    prefix_ranks = []
    tied, prefix_len = suffix_array.copy(), 1
    keys = np.where(text == 0, suffix_array - len(text), text)
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied[order]]
        is_run_start = run_start_mask(keys[order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        if len(prefix_ranks) < num_levels:
            prefix_ranks.append(ranks.copy())
        still_tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            ranks[suffixes].astype(np.int64) * len(text) + ranks[suffixes + prefix_len]
        )
        prefix_len = 2 * prefix_len
    return suffix_array, prefix_ranks


def _build_lcp_array(
    suffix_array: np.ndarray, prefix_ranks: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP length of each pair of adjacent suffixes, capped at ``2 ** len(prefix_ranks) - 1``."""
    lcp = np.zeros(len(suffix_array[1:]), np.int64)
    for level, ranks in reversed(list(enumerate(prefix_ranks))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]).astype(
            np.int64
        ) << level
    return lcp
