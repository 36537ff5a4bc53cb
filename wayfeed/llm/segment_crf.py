"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) for sparse entities.

A segmentation splits the tokens into entities of bounded length and single outside (non-entity) tokens. An entity's
score is the sum of its span-level feature weights for its type; an outside token scores zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wayfeed.llm.learning import Adagrad


class Segments(NamedTuple):
    """Candidate entities. Candidate ``i`` spans tokens ``[firsts[i], ends[i])`` and has features ``features[:, i]``."""

    firsts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Example(NamedTuple):
    """A training batch of short sequences delimited by ``bounds``, with each candidate's label (-1 for a non-entity)."""

    segments: Segments
    bounds: np.ndarray
    types: np.ndarray


@dataclass(frozen=True)
class SegmentCRF:
    """A semi-Markov CRF with parameters indexed as ``weights[feature, type]``."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[Example], num_features: int, num_types: int, epochs: int
    ) -> SegmentCRF:
        """Maximise the conditional likelihood of the labelled segmentations, with one gradient step per batch."""
        crf = cls(np.zeros((num_features, num_types), np.float32))
        optimiser = Adagrad(crf.weights, rate=0.5)
        for segments, bounds, labels in epochs * list(batches):
            gradients = crf.marginals(segments, bounds)
            entity_indices = np.flatnonzero(labels >= 0)
            gradients[entity_indices, labels[entity_indices]] -= 1
            update_indices = np.flatnonzero(np.abs(gradients).max(axis=1) > 1e-4)
            optimiser.step_rows(
                segments.features[:, update_indices].ravel(),
                np.tile(gradients[update_indices], (len(segments.features), 1)),
            )
        return crf

    def scores(self, segments: Segments) -> np.ndarray:
        """Return a score matrix with one row per candidate and one column per entity type."""
        return sum(
            self.weights.take(features, axis=0) for features in segments.features
        )

    def marginals(self, segments: Segments, bounds: np.ndarray) -> np.ndarray:
        """Compute the marginal probability of each candidate and entity type with the forward-backward algorithm."""
        potentials = np.exp(np.minimum(self.scores(segments), 40), dtype=float)
        sequence_ids = np.searchsorted(bounds, segments.firsts, side="right") - 1
        starts = segments.firsts - bounds[sequence_ids]
        lengths = segments.ends - segments.firsts
        num_steps = int(np.diff(bounds).max())
        max_length = int(lengths.max(initial=1))
        edge_weights = np.zeros((num_steps, max_length, len(bounds) - 1))
        edge_weights[starts, lengths - 1, sequence_ids] = potentials.sum(axis=1)
        edge_weights[:, 0] += 1

        forward, backward = np.zeros((2, num_steps + max_length, len(bounds) - 1))
        forward[0] = backward[num_steps] = 1
        for step in range(num_steps):
            forward[step + 1 : step + 1 + max_length] += (
                forward[step] * edge_weights[step]
            )
        for step in reversed(range(num_steps)):
            backward[step] = (
                edge_weights[step] * backward[step + 1 : step + 1 + max_length]
            ).sum(axis=0)
        context_weights = (
            forward[starts, sequence_ids]
            * backward[starts + lengths, sequence_ids]
            / backward[0, sequence_ids]
        )
        return potentials * context_weights[:, None]

    def promising(self, segments: Segments) -> np.ndarray:
        """Return ``(start, end, best type, score)`` rows for candidates that beat the outside score of zero."""
        scores = self.scores(segments)
        positive_indices = np.flatnonzero((scores > 0).any(axis=1))
        best_types = scores[positive_indices].argmax(axis=1)
        return np.column_stack(
            [
                segments.firsts[positive_indices],
                segments.ends[positive_indices],
                best_types,
                scores[positive_indices, best_types],
            ]
        )


def viterbi_decode(scored_candidates: np.ndarray) -> np.ndarray:
    """Return ``(start token, end token, type)`` rows for the entities in the highest-scoring segmentation.

    The Viterbi recursion is evaluated only at the tokens where a candidate ends.
    """
    candidates = scored_candidates[
        np.lexsort([scored_candidates[:, 0], scored_candidates[:, 1]])
    ]
    predecessors = np.searchsorted(
        candidates[:, 1], candidates[:, 0], side="right"
    ).tolist()
    best_scores = [0.0]
    for predecessor, score in zip(predecessors, candidates[:, 3].tolist(), strict=True):
        best_scores.append(max(best_scores[-1], best_scores[predecessor] + score))
    selected, remaining = [], len(candidates)
    while remaining:
        if best_scores[remaining] > best_scores[remaining - 1]:
            selected.append(remaining - 1)
            remaining = predecessors[remaining - 1]
        else:
            remaining -= 1
    return candidates[selected[::-1], :3].astype(np.int64)
