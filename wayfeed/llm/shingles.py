"""Sets of word shingles, stored as sorted 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wayfeed.llm.arrays import (
    sizes_to_bounds,
    run_start_mask,
    combine_hashes,
    ngram_hashes,
    mix64,
    bounds_to_group_ids,
    concat_ranges,
)
from wayfeed.llm.text import Texts


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets, where set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, shingle_size: int) -> ShingleSets:
        """Build each text's set of distinct ``shingle_size``-word shingles, lowercasing ASCII letters.

        A text with fewer words produces one shingle, and a text with no words produces none.
        """
        original = Texts.of(strings)
        texts = Texts(original.raw.lower(), original.bounds)
        words = texts.words()
        word_hashes = texts.hashes(words.starts, words.ends)
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        hashes = ngram_hashes(word_hashes, shingle_size)[
            concat_ranges(words.bounds[:-1], shingle_counts)
        ]
        bounds = sizes_to_bounds(shingle_counts)
        short_texts = np.flatnonzero((word_counts > 0) & (word_counts < shingle_size))
        padded_hashes = (
            word_hashes.take(words.bounds[short_texts] + n, mode="clip")
            * (word_counts[short_texts] > n)
            for n in range(shingle_size)
        )
        hashes[bounds[short_texts]] = combine_hashes(*padded_hashes)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(bounds_to_group_ids(bounds), hashes)
        return cls(hashes[distinct_mask], sizes_to_bounds(distinct_mask)[bounds])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.hashes[self.bounds[number] : self.bounds[number + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def minhashes(self, num_permutations: int) -> np.ndarray:
        """Return the MinHash signatures, with one row per permutation and one column per set."""
        values = (self.hashes >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        signatures = np.zeros((num_permutations, len(self)), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(
            signatures,
            mix64(np.arange(1, num_permutations + 1)).astype(np.uint32) | 1,
            strict=True,
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), self.bounds[non_empty]
            )
        return signatures


def intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    merged = np.sort(np.concatenate([a, b]), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
