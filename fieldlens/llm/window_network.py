"""A neural network that predicts a masked token from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace

import numpy as np

from fieldlens.llm import ragged
from fieldlens.llm.learning import (
    Adam,
    RowRmsProp,
    RowGradientAccumulator,
    Shapes,
    named_views,
    zero_parameters,
)

# Positions scored per forward pass, chosen so that its arrays fit in the CPU cache.
_FORWARD_BATCH_SIZE = 4096
# Values between this and its reciprocal are safe to sum and invert as 32-bit floats.
_MAX_SAFE_EXP_VALUE = 2.0**80
# Parameter tables that grow with the vocabulary size.
_SPARSE_PARAMETERS = ("embeddings", "forks")


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of ``reach`` tokens on each side, one tanh layer, and a hierarchical softmax.

    The network predicts one of ``side`` classes, then one of its ``side`` members (Goodman, 2001).
    Each member is a run of consecutive token IDs whose length is given by ``sizes`` (default 1).
    A balanced binary tree with learned internal nodes (``forks``) selects the token within a run
    (Morin and Bengio, 2005), so probabilities are exactly normalized for any vocabulary size.
    This class only defines the architecture; weights are one flat vector so they can be averaged.
    """

    side: int = 64
    reach: int = 2
    width: int = 16
    hidden: int = 32
    sizes: tuple[int, ...] = ()

    @cached_property
    def runs(self) -> np.ndarray:
        """Run offsets: the first token ID of each class member, then the end of the last run."""
        return ragged.lengths_to_offsets(self.sizes or [1] * self.side**2)

    @cached_property
    def run_of(self) -> np.ndarray:
        """The run index of each token."""
        return ragged.parent_indices(self.runs).astype(np.min_scalar_type(self.side**2))

    @cached_property
    def depths(self) -> np.ndarray:
        """The depth of each token in its run's binary tree."""
        cache = {1: np.zeros(1, np.int8)}

        def get_leaf_depths(size: int) -> np.ndarray:
            if size not in cache:
                cache[size] = (
                    np.append(
                        get_leaf_depths(size // 2), get_leaf_depths(size - size // 2)
                    )
                    + 1
                )
            return cache[size]

        return np.concatenate(
            [get_leaf_depths(size) for size in np.diff(self.runs).tolist()]
        )

    @property
    def n_tokens(self) -> int:
        """The vocabulary size, which also serves as the padding token ID."""
        return int(self.runs[-1])

    @property
    def shapes(self) -> Shapes:
        """The shape of each tensor in the parameter vector. A layer's last column is its bias."""
        return {
            "embeddings": (self.n_tokens + 1, self.width),
            "mixing": (self.hidden, 2 * self.reach * self.width + 1),
            "classes": (self.side, self.hidden + 1),
            "members": (self.side, self.side, self.hidden + 1),
            "forks": (self.n_tokens - self.side**2, self.hidden + 1),
        }

    @property
    def layers(self) -> slice:
        """The slice of dense weights between the two sparse tables; every batch uses nearly all."""
        embedding_size, *dense_sizes, _ = map(math.prod, self.shapes.values())
        return slice(embedding_size, embedding_size + sum(dense_sizes))

    def initial_parameters(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return random weights whose predictions approximate the unigram distribution."""
        parameters = zero_parameters(self.shapes)
        parameters += np.random.default_rng(seed).normal(0, 0.1, len(parameters))
        weights = named_views(parameters, self.shapes)
        cum_counts = np.append(0, np.cumsum(token_counts + 0.01))
        run_counts = np.diff(cum_counts[self.runs]).reshape(self.side, self.side)
        weights.classes[..., -1] = np.log(run_counts.sum(axis=1) / run_counts.sum())
        weights.members[..., -1] = np.log(
            run_counts / run_counts.sum(axis=1, keepdims=True)
        )
        weights.forks[:] = 0
        run_ids = np.arange(self.side**2)
        low = self.runs[:-1]
        high = self.runs[1:]
        while (splittable := high - low > 1).any():
            run_ids = run_ids[splittable]
            low = low[splittable]
            high = high[splittable]
            middle = (low + high) // 2
            odds = (cum_counts[high] - cum_counts[middle]) / (
                cum_counts[middle] - cum_counts[low]
            )
            weights.forks[middle - run_ids - 1, -1] = np.log(odds)
            run_ids = np.tile(run_ids, 2)
            low = np.append(low, middle)
            high = np.append(middle, high)
        return parameters

    def padded(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as one sequence with padding around each, and each token's position."""
        positions = np.arange(len(tokens)) + self.reach * (
            ragged.parent_indices(offsets) + 1
        )
        sequence = np.full(
            len(tokens) + self.reach * len(offsets), self.n_tokens, np.int32
        )
        sequence[positions] = tokens
        return sequence, positions

    def log_probabilities(
        self, parameters: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of the token at each position, given its context."""
        weights = named_views(parameters, self.shapes)
        log_probs = np.empty(len(positions))
        order = _argsort_by_class(self, sequence, positions)
        for start in range(0, len(order), _FORWARD_BATCH_SIZE):
            indices = order[start : start + _FORWARD_BATCH_SIZE]
            log_probs[indices] = _ForwardPass(
                self, weights, sequence, positions.take(indices)
            ).log_probabilities()
        return log_probs

    def gradient(
        self, parameters: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood (:meth:`log_probabilities`)."""
        gradient = np.zeros_like(parameters)
        gradient[self.layers], sparse_grads = Trainer(self, parameters).sparse_gradient(
            sequence, positions
        )
        for name, (rows, values) in sparse_grads.items():
            getattr(named_views(gradient, self.shapes), name)[rows] = values
        return gradient


class Trainer:
    """Trains ``parameters`` in place. A step updates only the sparse table rows its batch uses."""

    def __init__(self, network: WindowNetwork, parameters: np.ndarray):
        self.network = network
        self.parameters = parameters
        self._weights = named_views(parameters, network.shapes)
        self._layers = Adam(parameters[network.layers])
        self._tables = {
            name: RowRmsProp(getattr(self._weights, name))
            for name in _SPARSE_PARAMETERS
        }
        self._gradient = np.empty_like(parameters[network.layers])
        dense_shapes = {
            name: shape
            for name, shape in network.shapes.items()
            if name not in _SPARSE_PARAMETERS
        }
        self._slopes = named_views(self._gradient, dense_shapes)
        self._sums = RowGradientAccumulator(network.n_tokens + 1)

    def step(
        self, sequence: np.ndarray, positions: np.ndarray, learning_rate: float
    ) -> None:
        """Run one optimizer step to increase the likelihood of the tokens at ``positions``."""
        dense_grad, sparse_grads = self.sparse_gradient(sequence, positions)
        for name, (rows, values) in sparse_grads.items():
            self._tables[name].step(rows, values, learning_rate)
        self._layers.step(dense_grad, learning_rate)

    def sparse_gradient(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, dict[str, tuple[np.ndarray, np.ndarray]]]:
        """Return the dense gradient and, per sparse table, the used row indices and gradients.

        The dense gradient buffer is reused, so the next call overwrites it.
        """
        weights = self._weights
        grads = self._slopes
        loss_scale = 1 / max(len(positions), 1)
        batch = _ForwardPass(
            self.network,
            weights,
            sequence,
            positions.take(_argsort_by_class(self.network, sequence, positions)),
        )
        states = batch.states
        hidden_grads = batch.classes().backward(loss_scale, grads.classes[None])
        hidden_grads += batch.members().backward(loss_scale, grads.members)
        node_grads = self._sums.of(*batch.turns().backward(loss_scale, hidden_grads))
        hidden_grads *= np.subtract(1, np.square(states, out=states), out=states)

        hidden_grads = hidden_grads[:, :-1]
        grads.mixing[:, :-1] = hidden_grads.T @ batch.inputs
        grads.mixing[:, -1] = np.ones(len(positions), hidden_grads.dtype) @ hidden_grads
        input_grads = np.matmul(hidden_grads, weights.mixing[:, :-1], out=batch.inputs)
        embedding_grads = self._sums.of(
            batch.windows.ravel(), input_grads.reshape(-1, self.network.width)
        )
        return self._gradient, {"embeddings": embedding_grads, "forks": node_grads}


def _argsort_by_class(
    network: WindowNetwork, sequence: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return network.run_of.take(sequence.take(positions)).argsort(kind="stable")


def _hidden_states(inputs: np.ndarray, hidden_weights: np.ndarray) -> np.ndarray:
    """Return tanh activations plus a bias column of ones. Uses exp, much faster than np.tanh."""
    scaled_weights = np.zeros(
        (hidden_weights.shape[1], len(hidden_weights) + 1), hidden_weights.dtype
    )
    scaled_weights[:, :-1] = -2 * hidden_weights.T
    states = inputs @ scaled_weights[:-1]
    states += scaled_weights[-1]
    with np.errstate(over="ignore"):
        np.exp(states, out=states)
    states += 1
    np.divide(2, states, out=states)
    states -= 1
    states[:, -1] = 1
    return states


class _ForwardPass:
    """A forward pass with one row per position. Positions must be sorted by target token class."""

    def __init__(
        self,
        network: WindowNetwork,
        weights: SimpleNamespace,
        sequence: np.ndarray,
        positions: np.ndarray,
    ):
        self.network = network
        self.weights = weights
        self.tokens = sequence.take(positions)
        self.runs = network.run_of.take(self.tokens).astype(np.intp)
        self.class_of = self.runs // network.side
        context_offsets = [
            offset for offset in range(-network.reach, network.reach + 1) if offset
        ]
        self.windows = np.empty((len(positions), len(context_offsets)), np.intp)
        for column, offset in enumerate(context_offsets):
            self.windows[:, column] = sequence.take(positions + offset)
        inputs = weights.embeddings.take(self.windows, axis=0)
        self.inputs = inputs.reshape(
            len(positions), len(context_offsets) * network.width
        )
        self.states = _hidden_states(self.inputs, weights.mixing)

    def classes(self) -> _GroupedSoftmax:
        """Return the softmax that predicts each token's class."""
        bounds = [0, len(self.states)]
        return _GroupedSoftmax(
            self.states, self.weights.classes[None], bounds, self.class_of
        )

    def members(self) -> _GroupedSoftmax:
        """Return the softmax that predicts each token's run within its class."""
        n_classes = self.network.side
        bounds = self.class_of.searchsorted(np.arange(n_classes + 1)).tolist()
        return _GroupedSoftmax(
            self.states,
            self.weights.members,
            bounds,
            self.runs - self.class_of * n_classes,
        )

    def turns(self) -> _TreeDecisions:
        """Return the binary tree decisions that predict each token within its run."""
        return _TreeDecisions(self)

    def log_probabilities(self) -> np.ndarray:
        """Return the joint natural log probability of each target's class, run and tree path."""
        log_probs = np.log(
            np.maximum(self.classes().chances() * self.members().chances(), 1e-60)
        )
        decisions = self.turns()
        log_probs[decisions.places] -= decisions.losses()
        return log_probs


class _GroupedSoftmax:
    """A softmax in which rows ``bounds[i]:bounds[i + 1]`` use the weights ``group_weights[i]``.

    ``odds`` holds the exponentiated logits, not yet normalized by the row sums in ``totals``.
    ``answers`` holds the flat indices of the ``targets`` in ``odds``.
    """

    def __init__(
        self,
        states: np.ndarray,
        group_weights: np.ndarray,
        bounds: list[int],
        targets: np.ndarray,
    ):
        n_outputs = group_weights.shape[1]
        self.states = states
        self.odds = np.empty((len(states), n_outputs), states.dtype)
        self.answers = np.arange(0, self.odds.size, n_outputs) + targets
        self.parts = [
            (
                group,
                span := slice(start, stop),
                group_weights[group],
                states[span],
                self.odds[span],
            )
            for group, (start, stop) in enumerate(zip(bounds, bounds[1:]))
            if start < stop
        ]
        with np.errstate(over="ignore", invalid="ignore"):
            self._exponentiate(shifted=False)
        max_total = self.totals.max(initial=1)
        min_target_exp = self.right_odds.min(initial=1)
        if not (
            max_total < _MAX_SAFE_EXP_VALUE and min_target_exp > 1 / _MAX_SAFE_EXP_VALUE
        ):
            self._exponentiate(shifted=True)

    def chances(self) -> np.ndarray:
        """Return the probability of each target."""
        return self.right_odds.astype(np.float64) / self.totals

    def backward(self, loss_scale: float, weight_grads: np.ndarray) -> np.ndarray:
        """Fill ``weight_grads`` and return the hidden state gradients. Overwrites ``odds``."""
        row_scales = loss_scale / self.totals
        self.odds *= row_scales[:, None]
        self.odds.put(self.answers, self.right_odds * row_scales - loss_scale)
        hidden_grads = np.empty_like(self.states)
        weight_grads.fill(0)
        for group, span, weights, states, logit_grads in self.parts:
            logit_grads.T.dot(states, weight_grads[group])
            logit_grads.dot(weights, hidden_grads[span])
        return hidden_grads

    def _exponentiate(self, shifted: bool) -> None:
        for _, _, weights, states, logits in self.parts:
            states.dot(weights.T, logits)
        if shifted:
            self.odds -= self.odds.max(axis=1, keepdims=True)
        np.exp(self.odds, out=self.odds)
        self.totals = self.odds @ np.ones(self.odds.shape[1], self.odds.dtype)
        self.right_odds = self.odds.take(self.answers)


class _TreeDecisions:
    """The binary decisions on the tree paths to a batch's target tokens, stored level by level.

    ``places`` holds the rows with at least one decision, longest path first, so each level's rows
    are a prefix of the previous level's. ``margins`` holds the logits of the correct branches.
    """

    def __init__(self, batch: _ForwardPass):
        network, dtype = batch.network, batch.states.dtype
        neg_depths = -network.depths.take(batch.tokens)
        order = neg_depths.argsort(kind="stable")
        neg_levels = np.arange(
            0, neg_depths.min(initial=-1), -1, dtype=neg_depths.dtype
        )
        level_counts = neg_depths.take(order).searchsorted(neg_levels).tolist()
        self.places = order[: level_counts[0]]

        # A node's ID is the first token ID in its right subtree minus (run index + 1).
        runs = batch.runs.take(self.places)
        target = batch.tokens.take(self.places) - runs - 1
        low = network.runs.take(runs) - runs - 1
        size = network.runs.take(runs + 1) - network.runs.take(runs)
        decisions = []
        for count in level_counts:
            low, size = low[:count], size[:count]
            node_ids = low + (half := size >> 1)
            go_right = (target[:count] >= node_ids).astype(np.intp)
            decisions.append((self.places[:count], node_ids, go_right))
            low = low + half * go_right
            size = half + (size & go_right)
        row_indices, self.forks, go_right = map(np.concatenate, zip(*decisions))

        self.counts = level_counts
        self.signs = 2 * go_right.astype(dtype) - 1
        self.weights = batch.weights.forks.take(self.forks, axis=0)
        self.states = batch.states.take(row_indices, axis=0)
        self.margins = np.einsum("ij,ij->i", self.weights, self.states) * self.signs

    def losses(self) -> np.ndarray:
        """Return the negative log-likelihood of the target path for each row in ``places``."""
        losses = np.log(1 + np.exp(-np.abs(self.margins))) - np.minimum(self.margins, 0)
        return self._by_place(losses.astype(np.float64))

    def backward(
        self, loss_scale: float, hidden_grads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate into ``hidden_grads`` and return each decision's node ID and gradient."""
        with np.errstate(over="ignore"):
            logit_grads = self.signs * -loss_scale / (1 + np.exp(self.margins))
        logit_grads = logit_grads.repeat(self.states.shape[1]).reshape(
            self.states.shape
        )
        row_grads = self._by_place(
            np.multiply(self.weights, logit_grads, out=self.weights)
        )
        row_grads += hidden_grads.take(self.places, axis=0)
        hidden_grads[self.places] = row_grads
        return self.forks, np.multiply(self.states, logit_grads, out=self.states)

    def _by_place(self, values: np.ndarray) -> np.ndarray:
        start, *deeper_counts = self.counts
        for count in deeper_counts:
            values[:count] += values[start : (start := start + count)]
        return values[: len(self.places)]
