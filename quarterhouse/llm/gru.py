"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a window.

Gates and states use the softsign activation, x / (1 + |x|), which costs a fifth of tanh in NumPy.
Both directions run as one array operation: axis 0 of a hidden state is the direction.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Bytes at each end of a window that are read for context and not labelled.
MARGIN = 16

Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


class Gru(NamedTuple):
    """Parameters of a bidirectional GRU.

    Axis 0 of `inputs` and `recurrent` indexes the reset gate, update gate and candidate state.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> Gru:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.5, 3, 2 * 256, hidden_size)
        inputs[1] += 1  # Bias the update gate towards keeping the previous state.
        recurrent = sample_normal(hidden_size**-0.5, 3, 2, hidden_size, hidden_size)
        return cls(
            inputs,
            recurrent,
            sample_normal(0.3, 2, num_classes, hidden_size),
            sample_normal(0, num_classes, 1),
        )

    def train(
        self, next_batch: Callable[[], Batch], steps: int, learning_rate: float = 0.05
    ) -> None:
        """Update the weights in place using Adam, decaying the learning rate linearly to zero."""
        first_moments = [np.zeros_like(weights) for weights in self]
        second_moments = [np.zeros_like(weights) for weights in self]
        for step in range(1, steps + 1):
            _, grads = self.gradient(*next_batch())
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, grad, first_moment, second_moment in zip(
                self, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for bytes indexed by (position, window).

        The result is indexed by (class, position, window) and excludes the margins.
        """
        return self._classify(self._states(_bidirectional_indices(windows)))

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray, loss_weights: np.ndarray
    ) -> tuple[float, Gru]:
        """Compute the cross-entropy loss and its gradients by backpropagation through time.

        Each window has one label, and `loss_weights` weights each position outside its margins.
        """
        input_ids = _bidirectional_indices(windows)
        cache = []
        states = self._states(input_ids, cache)
        errors = self._classify(states)
        target_index = (labels, slice(None), np.arange(len(labels)))
        loss = -(np.log(errors[target_index].T + 1e-30) * loss_weights).sum()
        errors[target_index] -= 1
        errors *= loss_weights

        grads = Gru(*(np.zeros_like(weights) for weights in self))
        grads.bias[:, 0] = errors.sum(axis=(1, 2))
        upstream_grads = np.zeros_like(states)
        for direction, logit_grad in enumerate([errors, errors[:, ::-1]]):
            grads.outputs[direction] = np.tensordot(
                logit_grad, states[direction, MARGIN:], 2
            )
            upstream_grads[direction, MARGIN:] = np.tensordot(
                logit_grad, self.outputs[direction], (0, 0)
            )

        state_grad = np.zeros_like(states[:, 0])
        input_grads = np.empty((3, len(cache), *state_grad.shape), states.dtype)
        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(-1, -2))
        for t in reversed(range(len(cache))):
            previous_state, (reset_gate, update_gate), recurrent_proj, candidate = (
                cache[t]
            )
            state_grad += upstream_grads[:, t]
            gate_grads = np.empty((3, *state_grad.shape), states.dtype)
            gate_grads[2] = (
                state_grad * (1 - update_gate) * (1 - np.abs(candidate)) ** 2
            )
            gate_grads[1] = (
                state_grad
                * (previous_state - candidate)
                * _gate_derivative(update_gate)
            )
            gate_grads[0] = (
                gate_grads[2] * recurrent_proj * _gate_derivative(reset_gate)
            )
            input_grads[:, t] = gate_grads
            gate_grads[2] *= reset_gate
            grads.recurrent[:] += previous_state.swapaxes(-1, -2) @ gate_grads
            state_grad = state_grad * update_gate + (
                gate_grads @ recurrent_transposed
            ).sum(axis=0)

        hidden_size = states.shape[-1]
        flat_indices = (
            input_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        for grad, input_grad in zip(grads.inputs, input_grads):
            grad[:] = np.bincount(flat_indices, input_grad.ravel(), grad.size).reshape(
                grad.shape
            )
        return loss, grads

    def _states(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return hidden states indexed by (direction, step, window, unit).

        If `cache` is given, each step's activations are appended to it for backpropagation.
        """
        seq_length, _, batch_size = input_ids.shape
        states = np.empty(
            (2, seq_length, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        for t, step_ids in enumerate(input_ids):
            preactivations = self.inputs.take(step_ids, axis=1)
            recurrent_proj = state @ self.recurrent
            preactivations[:2] += recurrent_proj[:2]
            gates = _softsign(preactivations[:2])
            gates += 1
            gates *= 0.5
            preactivations[2] += gates[0] * recurrent_proj[2]
            candidate = _softsign(preactivations[2])
            if cache is not None:
                cache.append((state, gates, recurrent_proj[2], candidate))
            states[:, t] = state = candidate + gates[1] * (state - candidate)
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        inner_states = states[:, MARGIN:]
        forward, backward = (
            (weights @ hidden.reshape(-1, hidden.shape[-1]).T).reshape(
                -1, *hidden.shape[:2]
            )
            for weights, hidden in zip(self.outputs, inner_states)
        )
        scores = forward + backward[:, ::-1] + self.bias[..., None]
        scores = np.exp(scores - scores.max(axis=0))
        return scores / scores.sum(axis=0)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into `inputs`, indexed by (step, direction, window).

    Each direction stops before its trailing margin.
    """
    byte_ids = windows.astype(np.intp)
    return np.stack([byte_ids[:-MARGIN], 256 + byte_ids[MARGIN:][::-1]], axis=1)


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply the softsign activation in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2
