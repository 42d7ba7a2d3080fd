"""Bitwise byte prediction with logistic context mixing.

Based on Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). An
event packs a target byte and its preceding bytes into one integer, with the target in the high
bits. Per-event arrays have shape (bit, event), with a leading context axis where applicable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

CONTEXT_ORDERS = (1, 2, 3, 4, 5)
HISTORY_BYTES = max(CONTEXT_ORDERS)

_BIT_POSITIONS = np.arange(8, dtype=np.int32)[:, None]
_NUM_CONFIDENCE_LEVELS = 12
_NUM_GATES = len(CONTEXT_ORDERS) * _NUM_CONFIDENCE_LEVELS * _NUM_CONFIDENCE_LEVELS
_KNOTS, _MAX_LOGIT = 25, 12.0
NUM_PARAMETERS = _NUM_GATES + 256 * _KNOTS

_PRIOR = np.float32(0.1)
_STEPS_PER_LOGIT = 128
_BATCH_EVENTS = 2048


def encode_states(counts: np.ndarray) -> np.ndarray:
    """Encode count pairs as int16: quantized log-odds, with confidence in the low four bits."""
    zeros, ones = counts[..., 0], counts[..., 1]
    log_odds = np.log((ones + _PRIOR) / (zeros + _PRIOR)).clip(-_MAX_LOGIT, _MAX_LOGIT)
    confidence = (
        np.frexp(zeros + ones)[1].clip(0, _NUM_CONFIDENCE_LEVELS - 1).astype(np.int16)
    )
    return np.rint(log_odds * _STEPS_PER_LOGIT).astype(np.int16) << 4 | confidence


class _Prediction(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    towards_next: np.ndarray
    refined: np.ndarray


@dataclass(frozen=True)
class Mixer:
    """A logistic mixer that combines a bit's context states into one prediction.

    Each context contributes the log-odds of its counts, with a weight selected by its own
    confidence level and that of the longest context. An adaptive probability map (APM) then
    refines the weighted sum with a piecewise linear function selected by the byte's preceding bits.
    """

    parameters: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        parameters = np.zeros(NUM_PARAMETERS, np.float32)
        parameters[:_NUM_GATES] = 1 / len(CONTEXT_ORDERS)
        return cls(parameters)

    def learn(
        self,
        states: np.ndarray,
        events: np.ndarray,
        counts: np.ndarray,
        lr: float = 0.06,
    ) -> None:
        """Run one epoch of mini-batch AdaGrad, updating the parameters in place.

        The context statistics include the training events, so `states` must be leave-one-out
        states that exclude each event's own occurrence, with shape (order, bit, event).
        """
        grad_sq_sum = np.full(NUM_PARAMETERS, 10.0)
        for batch in _batch_slices(events):
            bits, nodes = _extract_bits_and_nodes(events[batch])
            pred = self._predict(states[..., batch].copy(), nodes)
            mix_err, apm_err = (
                _sigmoid(np.stack([pred.mixed, pred.refined])) - bits
            ) * counts[batch]
            grad = sum(
                np.bincount(indices.ravel(), values.ravel(), NUM_PARAMETERS)
                for indices, values in (
                    (pred.gates, pred.inputs * mix_err),
                    (pred.knots, apm_err * (1 - pred.towards_next)),
                    (pred.knots + 1, apm_err * pred.towards_next),
                )
            )
            grad_sq_sum += grad**2
            self.parameters[:] -= lr * grad / np.sqrt(grad_sq_sum)

    def cost(self, states: np.ndarray, events: np.ndarray) -> np.ndarray:
        """Return each event's code length in bits, given `states` of shape (order, bit, event)."""
        costs = np.empty(len(events), np.float32)
        for batch in _batch_slices(events):
            bits, nodes = _extract_bits_and_nodes(events[batch])
            logits = self._predict(states[..., batch].copy(), nodes).refined
            error_logits = logits * (1 - 2 * bits).astype(np.float32)
            costs[batch] = np.log2(1 + np.exp(error_logits)).sum(
                axis=0, dtype=np.float64
            )
        return costs

    def _predict(self, states: np.ndarray, nodes: np.ndarray) -> _Prediction:
        inputs = (states >> 4) * np.float32(1 / _STEPS_PER_LOGIT)
        confidence = states & 15
        orders = np.arange(len(CONTEXT_ORDERS), dtype=np.int16)[:, None, None]
        gates = (
            orders * _NUM_CONFIDENCE_LEVELS + confidence[-1]
        ) * _NUM_CONFIDENCE_LEVELS + confidence
        mixed = (
            (self.parameters.take(gates) * inputs)
            .sum(axis=0)
            .clip(-_MAX_LOGIT, _MAX_LOGIT)
        )

        knot_position = (mixed + _MAX_LOGIT) * ((_KNOTS - 1.001) / (2 * _MAX_LOGIT))
        knots = _NUM_GATES + nodes * _KNOTS + knot_position.astype(np.int32)
        interp_weight = knot_position - np.floor(knot_position)
        low = self.parameters.take(knots)
        high = self.parameters.take(knots + 1)
        refined = mixed + low + interp_weight * (high - low)
        return _Prediction(inputs, gates, mixed, knots, interp_weight, refined)


def _batch_slices(events: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + _BATCH_EVENTS)
        for start in range(0, len(events), _BATCH_EVENTS)
    )


def _extract_bits_and_nodes(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's bits, MSB first, and their node IDs: a leading 1, then the prior bits."""
    prefixed_bytes = (events >> 8 * HISTORY_BYTES).astype(np.int32) | 256
    return (prefixed_bytes >> (7 - _BIT_POSITIONS)) & 1, prefixed_bytes >> (
        8 - _BIT_POSITIONS
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
