"""A bidirectional GRU that classifies every byte of a window.

Batches have shape (step, window). The two directions are stacked on one axis and computed
together, with the backward direction reading the reversed window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_NUM_SYMBOLS = PADDING + 1


class Network(NamedTuple):
    """GRU parameters. The first axis of the gate weights is (update, reset, candidate)."""

    embedding: np.ndarray  # (gate, direction * symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    readout: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (label, step, window)."""
        states = np.empty((2, *symbols.shape, self.readout.shape[-1]), self.bias.dtype)
        for t, step in enumerate(_unroll(self, _bidirectional_inputs(symbols))):
            states[0, t], states[1, -1 - t] = step.state
        return _output_layer(self, states)


class _StepCache(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(num_units: int, num_labels: int, rng: np.random.Generator) -> Network:
    """Initialise random weights. Padding closes the update gate, leaving the state unchanged."""
    embedding = rng.normal(0, 0.1, (3, 2, _NUM_SYMBOLS, num_units))
    # Bias the update gates so that initial memory spans range from about two bytes to a few dozen.
    embedding[0] -= np.linspace(0, 3, num_units)
    embedding[0, :, PADDING] = -1e4
    weights = (
        embedding.reshape(3, -1, num_units),
        rng.normal(0, 0.5 / num_units**0.5, (3, 2, num_units, num_units)),
        rng.normal(0, 1 / num_units**0.5, (2, num_labels, num_units)),
        np.zeros((num_labels, 1)),
    )
    return Network(*(array.astype(np.float32) for array in weights))


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Train in place using Adam with gradient clipping and linear learning rate decay to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (symbols, labels) in zip(range(1, num_steps + 1), batches):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = compute_gradients(network, symbols, labels)
        norm = max(1.0, sum(float(np.square(grad).sum()) for grad in grads) ** 0.5)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * (np.square(grad / norm) - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate through time the mean per-byte cross-entropy against each window's label."""
    inputs = _bidirectional_inputs(symbols)
    steps = list(_unroll(network, inputs))
    states = np.stack([step.state for step in steps], axis=1)
    states = np.stack([states[0], states[1, ::-1]])
    num_units = states.shape[-1]

    d_logits = _output_layer(network, states)
    d_logits[labels, :, np.arange(len(labels))] -= 1
    d_logits *= (symbols != PADDING) / np.count_nonzero(symbols != PADDING)
    d_logits = d_logits.reshape(len(d_logits), -1)
    d_outputs = (d_logits.T @ network.readout).reshape(states.shape)
    d_outputs = np.stack([d_outputs[0], d_outputs[1, ::-1]], axis=1)

    d_input_proj, d_hidden_proj = (
        np.empty((3, *states.shape), states.dtype) for _ in range(2)
    )
    d_carry = 0
    recurrent_transposed = network.recurrent.swapaxes(-1, -2).copy()
    for t, (prev_state, update, reset, candidate_proj, candidate, _) in reversed(
        list(enumerate(steps))
    ):
        d_state = d_carry + d_outputs[t]
        d_gated = d_state * update
        d_candidate = d_gated * (1 - candidate**2)
        d_candidate_proj = d_candidate * reset
        d_update = d_gated * (candidate - prev_state) * (1 - update)
        d_reset = d_candidate_proj * candidate_proj * (1 - reset)
        d_input_proj[:, :, t] = d_update, d_reset, d_candidate
        d_hidden_proj[:, :, t] = d_update, d_reset, d_candidate_proj
        d_carry = (
            d_state
            - d_gated
            + (d_hidden_proj[:, :, t] @ recurrent_transposed).sum(axis=0)
        )

    flat_indices = (
        inputs.swapaxes(0, 1)[..., None] * num_units + np.arange(num_units)
    ).ravel()
    d_embedding = [
        np.bincount(flat_indices, d_gate.ravel(), network.embedding[0].size)
        for d_gate in d_input_proj
    ]
    prev_states = np.stack([step.before for step in steps], axis=1).reshape(
        2, -1, num_units
    )
    return Network(
        np.reshape(d_embedding, network.embedding.shape),
        prev_states.swapaxes(1, 2) @ d_hidden_proj.reshape(3, 2, -1, num_units),
        d_logits @ states.reshape(2, -1, num_units),
        d_logits.sum(axis=1, keepdims=True),
    )


def _bidirectional_inputs(symbols: np.ndarray) -> np.ndarray:
    """Return embedding row indices with shape (step, direction, window)."""
    return np.stack([symbols, symbols[::-1] + _NUM_SYMBOLS], axis=1, dtype=np.intp)


def _unroll(network: Network, inputs: np.ndarray) -> Iterator[_StepCache]:
    state = np.zeros(
        (*inputs.shape[1:], network.embedding.shape[-1]), network.bias.dtype
    )
    for indices in inputs:
        input_proj = network.embedding.take(indices, axis=1)
        hidden_proj = state @ network.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        # Compute the sigmoid in place via tanh, which cannot overflow.
        gates += hidden_proj[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= update
        state += prev_state
        yield _StepCache(prev_state, update, reset, hidden_proj[2], candidate, state)


def _output_layer(network: Network, states: np.ndarray) -> np.ndarray:
    forward, backward = network.readout @ states.reshape(
        2, -1, states.shape[-1]
    ).swapaxes(1, 2)
    scores = forward + backward + network.bias
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores.reshape(-1, *states.shape[1:3])
