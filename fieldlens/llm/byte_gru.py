"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a text."""

from __future__ import annotations

import numpy as np

from fieldlens.llm import ragged
from fieldlens.llm.learning import Adam, named_views, softmax_columns, zero_parameters

# Texts are split into consecutive windows of this many bytes, which are processed in batches.
WINDOW = 64
# Padding for short windows. It never occurs in UTF-8 and leaves the hidden state unchanged.
PAD = 0xFF
_WINDOW_BATCH_SIZE = 512
_UPDATE, _RESET, _PROPOSAL = range(3)


class ByteGru:
    """Single-layer bidirectional GRU with a per-byte softmax over ``n_labels`` on both states.

    Batches are time-major byte matrices, with one row per position and one column per window.
    """

    def __init__(self, n_labels: int, hidden: int, seed: int):
        self.n_labels, self.hidden = n_labels, hidden
        self.shapes = {
            "inputs": (2, 3, 256, hidden),
            "recurrent": (2, 3, hidden, hidden),
            "output": (2, n_labels, hidden),
            "bias": (n_labels, 1),
        }
        self.parameters = zero_parameters(self.shapes)
        self.parameters += np.random.default_rng(seed).normal(
            0, 0.15, len(self.parameters)
        )
        # Saturate the update gate for PAD. Its gradient is zero, so training does not change it.
        named_views(self.parameters, self.shapes).inputs[:, _UPDATE, PAD] = 100

    def fit(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> None:
        """Train on random windows of non-empty labelled texts, using class-balanced sampling."""
        rng = np.random.default_rng(seed)
        optimizer = Adam(self.parameters)
        sample_weights = 1 / np.bincount(labels)[labels]
        for step in range(steps):
            text_ids = rng.choice(
                len(labels), 64, p=sample_weights / sample_weights.sum()
            )
            text_starts = offsets[text_ids]
            stops = offsets[text_ids + 1]
            starts = rng.integers(
                text_starts, np.maximum(text_starts + 1, stops - WINDOW // 4)
            )
            gradient = self.gradient(_windows(data, starts, stops), labels[text_ids])
            gradient /= max(1.0, np.linalg.norm(gradient))
            optimizer.step(gradient, 0.04 * (1 - step / steps))

    def text_probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's label probabilities averaged over its bytes; zeros if empty."""
        lengths = np.diff(offsets)
        text_ids, window_idx = ragged.expand_ranges(
            np.zeros_like(lengths), -(-lengths // WINDOW)
        )
        starts = offsets[text_ids] + window_idx * WINDOW
        stops = offsets[text_ids + 1]
        totals = np.zeros((len(lengths), self.n_labels))
        for batch_start in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _windows(data, starts[batch], stops[batch])
            probs = self.position_probabilities(windows) * (windows != PAD)
            np.add.at(totals, text_ids[batch], probs.sum(axis=1).T)
        return totals / np.maximum(lengths, 1)[:, None]

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by (label, position, window)."""
        return self._forward(windows)[0].reshape(self.n_labels, *windows.shape)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of mean per-byte cross-entropy by backpropagation through time."""
        weights = named_views(self.parameters, self.shapes)
        gradient = np.zeros_like(self.parameters)
        grad_views = named_views(gradient, self.shapes)
        caches: tuple[list, list] = ([], [])
        d_logits, states = self._forward(windows, caches)
        valid_mask = (windows != PAD).ravel()
        d_logits[np.tile(labels, len(windows)), np.arange(windows.size)] -= 1
        d_logits *= valid_mask / valid_mask.sum()
        grad_views.bias[:, 0] = d_logits.sum(axis=1)
        for direction, stride in enumerate((1, -1)):
            grad_views.output[direction] = d_logits @ states[direction]
            d_states = (d_logits.T @ weights.output[direction]).reshape(
                *windows.shape, -1
            )
            grad_views.inputs[direction], grad_views.recurrent[direction] = (
                _backward_pass(
                    windows[::stride],
                    weights.recurrent[direction],
                    caches[direction],
                    d_states[::stride],
                )
            )
        return gradient

    def _forward(self, windows: np.ndarray, caches: tuple = (None, None)) -> tuple:
        weights = named_views(self.parameters, self.shapes)
        logits, states = weights.bias, []
        for direction, stride in enumerate((1, -1)):
            layer_states = np.empty(
                (*windows.shape, self.hidden), self.parameters.dtype
            )
            layer_weights = weights.inputs[direction], weights.recurrent[direction]
            _forward_pass(
                windows[::stride],
                *layer_weights,
                layer_states[::stride],
                caches[direction],
            )
            states.append(layer_states.reshape(windows.size, -1))
            logits = logits + weights.output[direction] @ states[direction].T
        return softmax_columns(logits), states


def _windows(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    indices = starts + np.arange(WINDOW)[:, None]
    return np.where(indices < stops, data.take(indices, mode="clip"), PAD)


def _forward_pass(
    windows: np.ndarray,
    w_input: np.ndarray,
    w_recurrent: np.ndarray,
    states: np.ndarray,
    cache: list | None,
) -> None:
    """Fill ``states`` in place, saving activations for backpropagation in ``cache`` if given."""
    state = np.zeros_like(states[0])
    for position, byte_values in enumerate(windows):
        input_proj = w_input.take(byte_values, axis=1)
        hidden_proj = state @ w_recurrent
        gates = input_proj[:_PROPOSAL]
        gates += hidden_proj[:_PROPOSAL]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate = np.tanh(
            input_proj[_PROPOSAL] + gates[_RESET] * hidden_proj[_PROPOSAL]
        )
        if cache is not None:
            cache.append((state, *gates, hidden_proj[_PROPOSAL], candidate))
        state = np.add(
            candidate, gates[_UPDATE] * (state - candidate), out=states[position]
        )


def _backward_pass(
    windows: np.ndarray, w_recurrent: np.ndarray, cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one direction's input and recurrent weight gradients from its state gradients."""
    d_input_proj = np.empty((3, *d_states.shape), d_states.dtype)
    d_recurrent = np.zeros_like(w_recurrent)
    d_carry = 0
    for position in reversed(range(len(windows))):
        prev_state, update, reset, hidden_proj, candidate = cache[position]
        d_state = d_states[position] + d_carry
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_update = d_state * (prev_state - candidate) * 2 * update * (1 - update)
        d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
        d_input_proj[:, position] = d_hidden_proj = np.stack(
            [d_update, d_reset, d_candidate]
        )
        d_hidden_proj[_PROPOSAL] *= reset
        d_recurrent += prev_state.T @ d_hidden_proj
        d_carry = d_state * update + (
            d_hidden_proj @ w_recurrent.transpose(0, 2, 1)
        ).sum(axis=0)
    one_hot = (np.arange(256)[:, None] == windows.ravel()).astype(d_states.dtype)
    return one_hot @ d_input_proj.reshape(3, windows.size, -1), d_recurrent
