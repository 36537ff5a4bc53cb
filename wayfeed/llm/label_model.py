"""A generative label model for noisy, correlated labelling functions (LFs) that needs no ground truth to train.

Each LF fires or abstains, conditioned on the latent label and on at most one other LF. The dependencies form the
forest with maximum mutual information over the pairs that are correlated under both labels (Chow and Liu, 1968;
Friedman et al., 1997), so redundant LFs are not double-counted. Expectation maximisation (EM) fits the forest and
its probability tables using only the document count for each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.1
_MAX_STEPS = 50
# Weaker correlations are attributed to the latent label. Otherwise the forest could absorb the label's signal.
_MIN_CORRELATION = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A tree-augmented naive Bayes model of LF votes.

    ``pairs[y, i, j, a, b]`` is the probability that LF ``i`` votes ``a`` and LF ``j`` votes ``b`` given label ``y``.
    The root of each tree is its own parent. ``precisions`` holds the estimated precision of each LF.
    """

    prior: float
    pairs: np.ndarray
    parents: np.ndarray
    precisions: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        precision_priors: np.ndarray,
    ) -> LabelModel:
        """Fit the model with EM, given a document count and a label (NaN if unlabelled) for each row of ``votes``.

        ``precision_priors`` estimates each LF's precision. It initialises EM and then has the weight of one document.
        If there are positive labels, unlabelled documents are downweighted to less than the total labelled weight,
        so that a large unlabelled set cannot make the two classes drift towards an unrelated split.
        """
        is_unlabelled = np.isnan(labels)
        if (labels == 1).any():
            counts = (
                np.where(
                    is_unlabelled, counts[~is_unlabelled].sum() / counts.sum() / 2, 1
                )
                * counts
            )
        one_hot = (
            np.stack([~votes, votes], axis=2)
            .reshape(len(votes), 2 * len(precision_priors))
            .astype(float)
        )
        probs = np.where(
            is_unlabelled, 1 - np.prod(1 - votes * precision_priors, axis=1), labels
        )
        for _ in range(_MAX_STEPS):
            model = cls._most_likely(
                one_hot,
                np.stack([counts * (1 - probs), counts * probs]),
                precision_priors,
            )
            previous_probs = probs
            probs = np.where(is_unlabelled, model.posterior(votes), labels)
            if np.allclose(previous_probs, probs, atol=1e-4):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        lf_ids = np.arange(len(self.parents))
        states = votes.astype(int)
        joint_probs = self.pairs[
            :, self.parents, lf_ids, states[:, self.parents], states
        ]
        parent_probs = self.pairs[
            :,
            self.parents,
            self.parents,
            states[:, self.parents],
            states[:, self.parents],
        ]
        clean_loglik, toxic_loglik = np.log(
            joint_probs / np.where(self.parents == lf_ids, 1, parent_probs)
        ).sum(axis=2)
        return sigmoid(
            toxic_loglik - clean_loglik + np.log(self.prior / (1 - self.prior))
        )

    @property
    def firing_rates(self) -> np.ndarray:
        """Probability that each LF fires given label 0 (first row) and label 1 (second row)."""
        return np.einsum("yii->yi", self.pairs[..., 1, 1])

    @property
    def correlations(self) -> np.ndarray:
        """Conditional correlations, where ``[y, i, j]`` is the correlation of LFs ``i`` and ``j`` given label ``y``."""
        return _correlations(self.pairs)

    @classmethod
    def _most_likely(
        cls, one_hot: np.ndarray, weights: np.ndarray, precision_priors: np.ndarray
    ) -> LabelModel:
        num_lfs = one_hot.shape[1] // 2
        cooccurrences = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
        joint = (
            cooccurrences.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)
            + _PSEUDO_COUNT
        )
        joint[:, range(num_lfs), range(num_lfs)] += _PSEUDO_COUNT * np.eye(2)
        totals = weights.sum(axis=1) + 4 * _PSEUDO_COUNT
        joint = joint / totals.reshape(2, 1, 1, 1, 1)
        class_priors = totals / totals.sum()
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = np.einsum(
            "y,yijab->ij", class_priors, joint * np.log(joint / marginal_product)
        )
        mutual_info *= _correlations(joint).min(axis=0) > _MIN_CORRELATION
        fp, tp = weights @ one_hot[:, 1::2]
        return cls(
            float(class_priors[1]),
            joint,
            _maximum_spanning_forest(mutual_info),
            (tp + precision_priors) / (tp + fp + 1),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def _correlations(joint: np.ndarray) -> np.ndarray:
    covariance = (
        joint[..., 1, 1] * joint[..., 0, 0] - joint[..., 0, 1] * joint[..., 1, 0]
    )
    return covariance / np.sqrt(
        joint.sum(axis=3).prod(axis=3) * joint.sum(axis=4).prod(axis=3)
    )


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest of the positive-weight edges (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if cut_weights.max() > 0 else child
        ), True
    return parents
