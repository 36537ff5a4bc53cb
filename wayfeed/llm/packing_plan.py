"""Build a packing plan from a length histogram using non-negative least squares.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The cost depends only on the window size, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# A combination whose total residual demand is below this many pieces would have its repeat count rounded to zero.
_NEGLIGIBLE_DEMAND = 0.5


class Slot(NamedTuple):
    """Placement of ``count`` pieces of one length, starting at rank ``first_rank`` within that length.

    Positions are token offsets into the concatenation of all sequences. Consecutive pieces start ``stride`` apart.
    """

    length: int
    first_rank: int
    count: int
    first_place: int
    stride: int


def plan_slots(histogram: np.ndarray, max_padding: float) -> list[Slot]:
    """Assign every piece to a slot. ``histogram[n]`` counts pieces of length ``n``; its last index is the window size.

    Exact combinations are planned first, then the pieces left by rounding are packed greedily. If a greedy sequence's
    padding fraction exceeds ``max_padding``, its pieces are instead concatenated across sequence boundaries.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    combinations = [
        *plan_exact_combinations(remaining),
        *plan_greedy_combinations(remaining),
    ]
    slots = []
    placed_counts = Counter()
    deferred_counts = Counter()
    offset = 0
    for lengths, repeats in combinations:
        if window - sum(lengths) > max_padding * window:
            for length in lengths:
                deferred_counts[length] += repeats
            continue
        for i, length in enumerate(lengths):
            slots.append(
                Slot(
                    length,
                    placed_counts[length],
                    repeats,
                    offset + sum(lengths[:i]),
                    window,
                )
            )
            placed_counts[length] += repeats
        offset += repeats * window
    for length, count in sorted(deferred_counts.items(), reverse=True):
        slots.append(Slot(length, placed_counts[length], count, offset, length))
        offset += count * length
    return slots


def plan_exact_combinations(remaining: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Yield combinations that fill the window, with rounded repeat counts, deducting their pieces from ``remaining``."""
    window = len(remaining) - 1
    if remaining[window]:
        yield _consume_pieces(remaining, [window], remaining[window])
    combinations = enumerate_exact_fits(remaining > 0)
    repeats = solve_repeat_counts(combinations, remaining, _NEGLIGIBLE_DEMAND)
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths, count = _consume_pieces(
            remaining, [int(n) for n in combinations[i] if n], round(repeats[i])
        )
        if count:
            yield lengths, count


def plan_greedy_combinations(remaining: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Consume all of ``remaining``, filling each sequence by repeatedly taking the longest piece that still fits."""
    while remaining.any():
        lengths, capacity = [], len(remaining) - 1
        for length in np.flatnonzero(remaining)[::-1].tolist():
            count = min(capacity // length, int(remaining[length]))
            lengths += [length] * count
            capacity -= length * count
        yield _consume_pieces(remaining, lengths, remaining.max())


def enumerate_exact_fits(present: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three ``present`` lengths that fill the window, longest first and zero-padded."""
    window = len(present) - 1
    usable = np.append(True, present[1:])
    middle, shortest = (
        grid.ravel() for grid in np.mgrid[: window // 2 + 1, : window // 3 + 1]
    )
    combinations = np.column_stack([window - middle - shortest, middle, shortest])
    combinations = combinations[(combinations[:, 0] >= middle) & (middle >= shortest)]
    return combinations[usable[combinations].all(axis=1)]


def solve_repeat_counts(
    combinations: np.ndarray, histogram: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve for the non-negative repeat counts that minimise the squared error against the histogram.

    Uses the Lawson-Hanson active-set method, which selects no more combinations than there are lengths, so rounding
    error stays small. Stops when no gradient exceeds ``tolerance`` or floating-point precision prevents progress.
    """
    piece_lengths = np.ascontiguousarray(combinations.T)
    active_set = _ActiveSet(combinations, len(histogram))
    error = np.inf
    while len(combinations):
        residual = histogram.astype(float) - active_set.pieces()
        gradient = (
            residual[piece_lengths[0]]
            + residual[piece_lengths[1]]
            + residual[piece_lengths[2]]
        )
        best = int(gradient.argmax())
        if gradient[best] <= tolerance or residual @ residual >= error:
            break
        error = residual @ residual
        active_set.add(best, gradient[best])
    repeats = np.zeros(len(combinations))
    repeats[active_set.members] = active_set.repeats
    return repeats


class _ActiveSet:
    """Tracks the active combinations, their least-squares repeat counts, and the inverse of their Gram matrix.

    The inverse is stored as a base matrix plus pending rank-one updates, applied in batches with one matrix product.
    """

    _FOLD_AFTER = 64

    def __init__(self, combinations: np.ndarray, lengths: int) -> None:
        self._combinations = combinations
        self._seats = np.full(lengths, -1)
        self._values = np.zeros(lengths)
        self._base = np.zeros((lengths, lengths))
        self._changes = np.zeros((0, lengths))
        self._weights = np.zeros(0)

    @property
    def members(self) -> np.ndarray:
        return self._seats[self._seats >= 0]

    @property
    def repeats(self) -> np.ndarray:
        return self._values[self._seats >= 0]

    def pieces(self) -> np.ndarray:
        """Return the number of pieces of each length used by the active combinations."""
        return self._histogram(self.members, self.repeats)

    def add(self, combination: int, gradient: float) -> None:
        """Add a combination and step towards the new optimum, dropping members whose count reaches zero."""
        column = self._histogram([combination], np.ones(1))
        inner_products = column[self._combinations[self._seats]].sum(axis=1) * (
            self._seats >= 0
        )
        direction = -self._solve(inner_products)
        schur_complement = column @ column + inner_products @ direction
        if schur_complement < 1e-9:
            return
        index = int(self._seats.argmin())
        self._seats[index], self._values[index], direction[index] = combination, 0, 1
        self._change(direction, 1 / schur_complement)
        optimum = self._values + direction * gradient / schur_complement
        while len(infeasible := np.flatnonzero((optimum < 0) & (self._seats >= 0))):
            step_sizes = self._values[infeasible] / (
                self._values[infeasible] - optimum[infeasible]
            )
            index = infeasible[step_sizes.argmin()]
            self._values = np.maximum(
                self._values + step_sizes.min() * (optimum - self._values), 0
            )
            row = self._solve((np.arange(len(optimum)) == index).astype(float))
            self._change(row, -1 / row[index])
            optimum -= row * optimum[index] / row[index]
            self._seats[index] = -1
        self._values = optimum

    def _histogram(
        self, members: np.ndarray | list[int], repeats: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(
            self._combinations[members].ravel(), np.repeat(repeats, 3), len(self._seats)
        )
        counts[0] = 0
        return counts

    def _solve(self, vector: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(vector)
        correction = (
            self._changes[:, nonzero] @ vector[nonzero] * self._weights
        ) @ self._changes
        return (vector[nonzero] @ self._base[nonzero] + correction) * (self._seats >= 0)

    def _change(self, direction: np.ndarray, weight: float) -> None:
        self._changes, self._weights = np.vstack([self._changes, direction]), np.append(
            self._weights, weight
        )
        if len(self._weights) == self._FOLD_AFTER:
            self._base += (self._changes.T * self._weights) @ self._changes
            self._changes, self._weights = self._changes[:0], self._weights[:0]


def _consume_pieces(
    remaining: np.ndarray, lengths: list[int], max_repeats: int
) -> tuple[list[int], int]:
    """Deduct the pieces for up to ``max_repeats`` sequences of these lengths from ``remaining``, in place."""
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in Counter(lengths).items()),
        )
    )
    np.subtract.at(remaining, lengths, repeats)
    return lengths, repeats
