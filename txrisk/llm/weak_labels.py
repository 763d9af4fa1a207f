"""Weak supervision: learn from noisy labeling functions that often abstain, without ground-truth labels.

Both models are fitted on pattern counts rather than individual rows, so their cost does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txrisk.llm.arrays import sigmoid

# Prior labeler reliability and its pseudo-count. The bounds stop a labeler from being fully trusted or inverted.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
RELIABILITY_BOUNDS = (0.55, 0.99)
# Prior, pseudo-count and bounds for the fraction of true spans among the candidates of each kind.
PRIOR_SHARE, PRIOR_CANDIDATES = 0.5, 20
PRIOR_BOUNDS = (0.2, 0.95)

MAX_EM_STEPS = 200
GRADIENT_DESCENT_STEPS = 300
WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and the fraction of true spans of each kind."""

    reliabilities: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls,
        kinds: np.ndarray,
        votes: np.ndarray,
        counts: np.ndarray,
        is_certain: np.ndarray,
    ) -> LabelModel:
        """Fit by expectation-maximisation, assuming independent labelers. Kinds in ``is_certain`` are always true."""
        model = cls(
            np.full(votes.shape[1], PRIOR_RELIABILITY),
            np.full(len(is_certain), PRIOR_SHARE),
        )
        n_votes = counts @ (votes != 0)
        n_candidates = np.bincount(kinds, counts, len(is_certain))
        for _ in range(MAX_EM_STEPS):
            expected_true = counts * np.where(
                is_certain[kinds], 1.0, model.probability(kinds, votes)
            )
            n_correct = expected_true @ (votes > 0) + (counts - expected_true) @ (
                votes < 0
            )
            true_by_kind = np.bincount(kinds, expected_true, len(is_certain))
            reliabilities = np.clip(
                (n_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (n_votes + PRIOR_VOTES),
                *RELIABILITY_BOUNDS,
            )
            shares = np.clip(
                (true_by_kind + PRIOR_SHARE * PRIOR_CANDIDATES)
                / (n_candidates + PRIOR_CANDIDATES),
                *PRIOR_BOUNDS,
            )
            if np.allclose(reliabilities, model.reliabilities) and np.allclose(
                shares, model.shares
            ):
                break
            model = cls(reliabilities, shares)
        return model

    def probability(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each span is true, given its votes."""
        return sigmoid(
            _log_odds(self.shares)[kinds] + votes @ _log_odds(self.reliabilities)
        )


@dataclass(frozen=True)
class SparseLogistic:
    """Logistic regression on sparse rows that all have the same number of active features."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        counts: np.ndarray,
        n_features: int,
    ) -> SparseLogistic:
        """Fit soft labels by Nesterov-accelerated gradient descent, scaling steps by a per-feature curvature bound."""
        n_active = features.shape[1]
        curvature = (
            np.bincount(features.ravel(), np.repeat(counts, n_active), n_features)
            * n_active
            / 4
            + WEIGHT_DECAY
        )
        weights = lookahead = np.zeros(n_features)
        for step in range(GRADIENT_DESCENT_STEPS):
            errors = counts * (cls(lookahead).probability(features) - targets)
            gradient = (
                np.bincount(features.ravel(), np.repeat(errors, n_active), n_features)
                + WEIGHT_DECAY * lookahead
            )
            prev_weights = weights
            weights = lookahead - gradient / curvature
            lookahead = weights + step / (step + 3) * (weights - prev_weights)
        return cls(weights)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.weights[features].sum(axis=-1))


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
