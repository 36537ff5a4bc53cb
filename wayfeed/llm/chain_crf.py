"""A linear-chain conditional random field (CRF) for variable-length sequences.

All sequences in a batch are concatenated into one chain. Forward-backward splits the chain into short chunks (lanes)
processed in parallel, and passes each lane's final message to the next until convergence. This gives the marginals
of the full sequences at a cost that is independent of the longest sequence's length.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wayfeed.llm.arrays import group_sums, bounds_to_group_ids
from wayfeed.llm.learning import Adagrad, scatter_add_rows

_LANE_LENGTH = 96
_SETTLED = 1e-7


class SequenceBatch(NamedTuple):
    """A batch of item sequences, delimited by ``bounds``.

    Identical items share features: item ``i`` uses group ``kinds[i]`` of ``features``, delimited by ``feature_bounds``.
    """

    kinds: np.ndarray
    bounds: np.ndarray
    features: np.ndarray
    feature_bounds: np.ndarray


@dataclass(frozen=True)
class ChainCRF:
    """A linear-chain CRF.

    ``weights[feature, label]`` holds the emission weights, and ``transitions[a, b]`` scores label ``b`` after ``a``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Iterable[tuple[SequenceBatch, np.ndarray]],
        features: int,
        num_labels: int,
    ) -> ChainCRF:
        """Maximise the conditional likelihood, taking one gradient step per labelled batch."""
        crf = cls(
            np.zeros((features, num_labels), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        weight_optimiser = Adagrad(crf.weights, rate=0.15)
        transition_optimiser = Adagrad(crf.transitions, rate=0.4)
        for batch, true_labels in batches:
            emission_grad, transition_grad = crf._expectations(batch)
            emission_grad[np.arange(len(true_labels)), true_labels] -= 1
            non_start_indices = np.setdiff1d(
                np.arange(len(true_labels)), batch.bounds, assume_unique=True
            )
            np.subtract.at(
                transition_grad,
                (true_labels[non_start_indices - 1], true_labels[non_start_indices]),
                1,
            )
            feature_group_grad = scatter_add_rows(
                batch.kinds, emission_grad, len(batch.feature_bounds) - 1
            )
            weight_optimiser.step_rows(
                batch.features,
                feature_group_grad[bounds_to_group_ids(batch.feature_bounds)],
            )
            transition_optimiser.step_rows(np.arange(num_labels), transition_grad)
        return crf

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return the marginal probability of each label (column) for each item (row), given its full sequence."""
        emissions, forward, backward = self._messages(batch)
        return _normalise_rows(emissions * forward * backward)

    def _expectations(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals and the expected transition counts."""
        emissions, forward, backward = self._messages(batch)
        non_start_indices = np.setdiff1d(
            np.arange(len(emissions)), batch.bounds, assume_unique=True
        )
        left = (emissions * forward)[non_start_indices - 1]
        right = (emissions * backward)[non_start_indices]
        transition_potentials = np.exp(self.transitions)
        normalisers = ((left @ transition_potentials) * right).sum(
            axis=1, keepdims=True
        )
        return _normalise_rows(
            emissions * forward * backward
        ), transition_potentials * (left.T @ (right / normalisers))

    def _messages(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the emission potentials, forward messages and backward messages for each item."""
        scores = group_sums(
            self.weights.take(batch.features, axis=0), batch.feature_bounds
        )
        emissions = np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -40)
        ).take(batch.kinds, axis=0)
        is_boundary = np.zeros(len(emissions) + 1, bool)
        is_boundary[batch.bounds] = True
        transition_potentials = np.exp(
            self.transitions - self.transitions.max()
        ).astype(emissions.dtype)
        return (
            emissions,
            _pass_messages(emissions, is_boundary[:-1], transition_potentials),
            _pass_messages(
                emissions[::-1], is_boundary[:0:-1], transition_potentials.T
            )[::-1],
        )


def _pass_messages(
    own: np.ndarray, is_start: np.ndarray, transition_potentials: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each item from the emission potentials ``own``.

    The message is reset to uniform at the start of each sequence.
    """
    (num_items, num_labels), padding = own.shape, -len(own) % _LANE_LENGTH
    own = np.concatenate([own, np.ones((padding, num_labels), own.dtype)])
    own = np.ascontiguousarray(
        own.reshape(-1, _LANE_LENGTH, num_labels).transpose(1, 2, 0)
    )
    is_start = np.append(is_start, np.ones(padding, bool)).reshape(-1, _LANE_LENGTH).T
    messages = np.zeros_like(own)
    incoming = np.ones_like(own[0])
    while True:
        message = incoming
        for step in range(_LANE_LENGTH):
            message = np.where(is_start[step], 1, message)
            if np.allclose(message, messages[step], rtol=_SETTLED, atol=0):
                return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:num_items]
            messages[step] = message
            message = message * own[step]
            message = transition_potentials.T @ (message / message.sum(axis=0))
        incoming = np.roll(message, 1, axis=1)


def _normalise_rows(values: np.ndarray) -> np.ndarray:
    return values / (values @ np.ones(values.shape[1], values.dtype))[:, None]
