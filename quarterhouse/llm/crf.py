"""A linear-chain conditional random field with two tags, over hashed token features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 21

_MAX_SCORE = 30.0


class TokenSequences(NamedTuple):
    """Concatenated token sequences.

    `features` has one row of hashed indices per feature. `opens` flags each sequence's first token.
    """

    features: np.ndarray
    opens: np.ndarray


@dataclass(frozen=True)
class Crf:
    """`weights` score tag 1 relative to tag 0, and `transitions[a, b]` scores tag b after tag a.

    The first token of a sequence is scored as if it followed tag 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenSequences, np.ndarray]],
        steps: int = 120,
        learning_rate: float = 0.5,
        l2_penalty: float = 0.5,
    ) -> Crf:
        """Maximize the likelihood of each batch's tags using AdaGrad with L2 regularization."""
        model = cls(
            np.zeros(1 << FEATURE_BITS, np.float32),
            np.array([[0.0, -6.0], [0.0, -6.0]]),
        )
        weight_accumulator = np.ones_like(model.weights)
        transition_accumulator = np.ones((2, 2))
        batches_per_feature = np.zeros_like(model.weights)
        prepared_batches = []
        for sequences, tags in batches:
            feature_ids = np.flatnonzero(np.bincount(sequences.features.ravel()))
            batches_per_feature[feature_ids] += 1
            prepared_batches.append((sequences, tags, feature_ids))
        for sequences, tags, feature_ids in islice(
            cycle(prepared_batches), max(steps, 3 * len(prepared_batches))
        ):
            score_grad, transition_grad = model.gradient(sequences, tags)
            grad = np.bincount(
                sequences.features.ravel(), np.tile(score_grad, len(sequences.features))
            )
            grad = (
                grad[feature_ids]
                + l2_penalty
                * model.weights[feature_ids]
                / batches_per_feature[feature_ids]
            )
            weight_accumulator[feature_ids] += grad**2
            model.weights[feature_ids] -= (
                learning_rate * grad / np.sqrt(weight_accumulator[feature_ids])
            )
            transition_accumulator += transition_grad**2
            model.transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(transition_accumulator)
            )
        return model

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole sequence."""
        _, forward, backward = self._messages(sequences)
        odds = forward * backward
        return odds / (1 + odds)

    def gradient(
        self, sequences: TokenSequences, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for the token scores and `transitions`."""
        emissions, forward, backward = self._messages(sequences)
        ones = np.ones_like(emissions)
        previous_odds = np.stack([ones, np.roll(forward, 1) * ~sequences.opens])
        current_odds = np.stack([ones, emissions * backward])
        pair_probs = (
            previous_odds[:, None]
            * np.exp(self.transitions)[:, :, None]
            * current_odds[None]
        )
        pair_probs /= pair_probs.sum(axis=(0, 1))
        observed_counts = np.bincount(
            2 * (np.roll(tags, 1) & ~sequences.opens) + tags, minlength=4
        )
        return pair_probs[:, 1].sum(axis=0) - tags, pair_probs.sum(
            axis=2
        ) - observed_counts.reshape(2, 2)

    def _messages(
        self, sequences: TokenSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's emission, forward message and backward message as odds of tag 1."""
        scores = sum(
            self.weights.take(feature_ids) for feature_ids in sequences.features
        )
        emissions = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE), dtype=np.float64)
        (_, trans_01), (trans_10, trans_11) = np.exp(
            self.transitions - self.transitions[0, 0]
        )
        has_previous = ~sequences.opens
        forward = _scan(
            trans_11 * emissions * has_previous,
            trans_01 * emissions,
            trans_10 * has_previous,
        )
        has_next = np.roll(has_previous, -1)[::-1]
        next_emissions = np.roll(emissions * has_previous, -1)[::-1]
        backward = _scan(
            trans_11 * next_emissions,
            np.where(has_next, trans_10, 1.0),
            trans_01 * next_emissions,
        )
        return emissions, forward, backward[::-1]


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1), starting from zero.

    Uses a parallel prefix scan: two steps compose into one of the same form, which halves the
    problem. The result is exact and takes O(log n) array operations, however long any sequence is.
    """
    if len(a) < 2:
        return b.copy()
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    result = np.empty_like(b)
    result[odd] = _scan(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = result[1:-1:2]
    result[0] = b[0]
    result[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return result
