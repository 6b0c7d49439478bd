"""A bidirectional LSTM in NumPy that outputs one logit per timestep.

Sequences are concatenated in one matrix and processed as a batch, without padding. The first
axis of the recurrent weights and states is the direction.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillroll.llm.logistic import sigmoid
from tillroll.llm.ragged import lengths_to_offsets

_DIRECTIONS = np.array([[0], [1]])


def _iter_timestep_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices for the forward and backward directions at each timestep, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    start_rows = np.stack((offsets[order], offsets[order + 1] - 1))
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, batch_size in enumerate(batch_sizes.tolist()):
        yield start_rows[:, :batch_size] + step * (1 - 2 * _DIRECTIONS)


class BiLstm(NamedTuple):
    """A dense layer, forward and backward LSTMs, and a linear head over the dense output and both hidden states."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    input_to_logit: np.ndarray
    state_to_logit: np.ndarray

    @classmethod
    def random(
        cls, input_dim: int, width: int, hidden_dim: int, rng: np.random.Generator
    ) -> "BiLstm":
        def normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        # Gate order is input, forget, output, candidate. The forget bias starts at 1 to retain cell state.
        bias = np.tile(np.repeat(np.float32([0, 1, 0, 0]), hidden_dim), (2, 1, 1))
        gates = normal(width**-0.5, 2, width, 4 * hidden_dim), normal(
            0.5 * hidden_dim**-0.5, 2, hidden_dim, 4 * hidden_dim
        )
        return cls(
            normal(0.05, input_dim, width),
            *gates,
            bias,
            normal(0.1, width),
            normal(0.1, 2, hidden_dim, 1)
        )

    def _read(
        self, vectors: np.ndarray, lengths: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the forward pass's logits, dense output and hidden states. ``cache`` collects values for backprop."""
        hidden_dim = self.from_state.shape[1]
        dense = np.tanh(vectors @ self.embedding)
        states = np.empty((2, len(dense), hidden_dim), dense.dtype)
        state = cell = np.zeros((2, len(lengths), hidden_dim), dense.dtype)
        for rows in _iter_timestep_indices(lengths):
            prev_state = state[:, : rows.shape[1]]
            prev_cell = cell[:, : rows.shape[1]]
            preact = (
                dense[rows] @ self.from_input
                + prev_state @ self.from_state
                + self.gate_bias
            )
            gates = sigmoid(preact[..., : 3 * hidden_dim])
            candidate = np.tanh(preact[..., 3 * hidden_dim :])
            cell = (
                gates[..., hidden_dim : 2 * hidden_dim] * prev_cell
                + gates[..., :hidden_dim] * candidate
            )
            tanh_cell = np.tanh(cell)
            states[_DIRECTIONS, rows] = state = gates[..., 2 * hidden_dim :] * tanh_cell
            if cache is not None:
                cache.append((rows, prev_state, prev_cell, gates, candidate, tanh_cell))
        return (
            dense @ self.input_to_logit
            + (states @ self.state_to_logit).sum(axis=(0, 2)),
            dense,
            states,
        )

    def logits(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._read(vectors, lengths)[0]

    def gradient(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute the gradient of the mean log loss using backpropagation through time."""
        hidden_dim, cache = self.from_state.shape[1], []
        logits, dense, states = self._read(vectors, lengths, cache)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_states = d_logits[:, None] * self.state_to_logit.mT
        d_preact = np.empty((2, len(dense), 4 * hidden_dim), dense.dtype)
        prev_states = np.empty_like(states)
        d_state_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), hidden_dim), dense.dtype
        )
        for rows, prev_state, prev_cell, gates, candidate, tanh_cell in reversed(cache):
            batch_size = rows.shape[1]
            d_state = d_states[_DIRECTIONS, rows] + d_state_next[:, :batch_size]
            d_cell = (
                d_state * gates[..., 2 * hidden_dim :] * (1 - tanh_cell**2)
                + d_cell_next[:, :batch_size]
            )
            d_gates = np.concatenate(
                (d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell), axis=2
            )
            d_candidate = d_cell * gates[..., :hidden_dim] * (1 - candidate**2)
            d_step = np.concatenate(
                (d_gates * gates * (1 - gates), d_candidate), axis=2
            )
            d_preact[_DIRECTIONS, rows], prev_states[_DIRECTIONS, rows] = (
                d_step,
                prev_state,
            )
            d_state_next[:, :batch_size] = d_step @ self.from_state.mT
            d_cell_next[:, :batch_size] = (
                d_cell * gates[..., hidden_dim : 2 * hidden_dim]
            )
        d_dense = (d_preact @ self.from_input.mT).sum(axis=0) + d_logits[
            :, None
        ] * self.input_to_logit
        return self._make(
            (
                vectors.T @ (d_dense * (1 - dense**2)),
                dense.T @ d_preact,
                prev_states.mT @ d_preact,
                d_preact.sum(axis=1, keepdims=True),
                d_logits @ dense,
                states.mT @ d_logits[:, None],
            )
        )


def train(
    model: BiLstm,
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    steps: int,
    rng: np.random.Generator,
    batch_size: int = 16,
    learning_rate: float = 0.02,
    weight_decay: float = 0.05,
) -> BiLstm:
    """Train a copy of the model with mini-batch AdamW. Each example is one sequence's vectors and labels."""
    weights = [param.copy() for param in model]
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        vectors, labels = zip(
            *(examples[i] for i in rng.integers(len(examples), size=batch_size)),
            strict=True
        )
        lengths = np.array([len(sequence) for sequence in labels])
        grads = BiLstm(*weights).gradient(
            np.concatenate(vectors), lengths, np.concatenate(labels)
        )
        step_lr = learning_rate * (1 - (step - 1) / steps)
        for param, grad, exp_avg, exp_avg_sq in zip(
            weights, grads, exp_avgs, exp_avg_sqs, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-5)
            )
            param -= step_lr * (update + weight_decay * param)
    return BiLstm(*weights)
