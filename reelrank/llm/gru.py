"""A GRU language model over a small vocabulary, with a class-factored (two-level hierarchical) softmax.

Token s is member s % m of class s // m, where m is the class size. Its probability is P(class) * P(member | class),
so the cost scales with the number of classes plus the class size instead of the full vocabulary size.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from reelrank.llm.batches import offsets

_TOKENS_PER_BATCH = 6144
_MASKED_LOGIT = -30.0
_MAX_LOGIT = 60.0


class GRUNetwork(NamedTuple):
    """GRU weights or their gradients. Gate arrays are stacked in the order update, reset, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    gate_bias: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_member: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def start(
        cls, counts: np.ndarray, embedding: int, hidden: int, seed: int
    ) -> GRUNetwork:
        """Initialise a network that predicts the unigram distribution of `counts`, a (classes, members) matrix."""
        rng, (num_classes, class_size) = np.random.default_rng(seed), counts.shape

        def to_log_probs(values: np.ndarray) -> np.ndarray:
            probs = np.maximum(values, 1) / np.maximum(
                values.sum(axis=-1, keepdims=True), 1
            )
            return np.where(values > 0, np.log(probs), _MASKED_LOGIT)

        weights = (
            rng.normal(0, 0.3, (counts.size, embedding)),
            rng.normal(0, embedding**-0.5, (3, embedding, hidden)),
            np.array([np.linspace(-1, 3, hidden), np.zeros(hidden), np.zeros(hidden)])[
                :, None
            ],
            rng.normal(0, hidden**-0.5, (3, hidden, hidden)),
            np.zeros((hidden, num_classes)),
            to_log_probs(counts.sum(axis=1)),
            np.zeros((num_classes, hidden, class_size)),
            to_log_probs(counts),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def flat(self) -> np.ndarray:
        """Return a copy of all parameters as a single 1-D array."""
        return np.concatenate([values.ravel() for values in self])

    def backed_by(self, buffer: np.ndarray) -> GRUNetwork:
        """Return a network of the same shape whose arrays are views into the flat `buffer`."""
        parts = np.split(buffer, offsets([values.size for values in self])[1:-1])
        return GRUNetwork(
            *(part.reshape(values.shape) for part, values in zip(parts, self))
        )

    def log_likelihoods(
        self, inputs: np.ndarray, targets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, for concatenated documents of the given `lengths`.

        Documents are processed as one batch from a zero hidden state, which is carried across windows until they end.
        """
        positions = np.arange(len(inputs)) - np.repeat(offsets(lengths)[:-1], lengths)
        step_offsets = offsets(np.bincount(positions))
        time_major_order = np.empty(len(inputs), np.int64)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        time_major_order[step_offsets[positions] + np.repeat(length_ranks, lengths)] = (
            np.arange(len(inputs))
        )

        cell = _GRUCell(self)
        log_probs = np.empty(len(inputs))
        state = np.zeros((len(lengths), len(self.to_class)), self.to_class.dtype)
        window_starts = np.flatnonzero(
            np.diff(step_offsets[:-1] // _TOKENS_PER_BATCH, prepend=-1)
        )
        for start_step, end_step in pairwise([*window_starts, len(step_offsets) - 1]):
            indices = time_major_order[
                step_offsets[start_step] : step_offsets[end_step]
            ]
            token_ids = inputs[indices]
            states = np.empty((len(indices), state.shape[1]), state.dtype)
            for start, end in pairwise(
                (
                    step_offsets[start_step : end_step + 1] - step_offsets[start_step]
                ).tolist()
            ):
                cell.forward(
                    state[: end - start], token_ids[start:end], states[start:end]
                )
                state = states[start:end]
            log_probs[indices] = _HierarchicalSoftmax(
                self, states, targets[indices]
            ).log_likelihoods()
        return log_probs

    def gradients(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        fresh: np.ndarray,
        loss_mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[GRUNetwork, np.ndarray]:
        """Return the gradients of one window's summed loss, and the final hidden state.

        Token arrays have shape (time steps, batch size). The state is reset where `fresh` is true, and only targets
        in `loss_mask` contribute to the loss. Gradients do not propagate into the initial `state`.
        """
        cell = _GRUCell(self)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        cache = []
        for token_ids, reset_mask, next_state in zip(inputs, fresh, states):
            prev_state, state = state.copy(), next_state
            prev_state[reset_mask] = 0
            cache.append((prev_state, *cell.forward(prev_state, token_ids, next_state)))

        softmax = _HierarchicalSoftmax(
            self, states.reshape(inputs.size, -1), targets.ravel()
        )
        grad_states, *output_grads = softmax.gradients(loss_mask.ravel())
        grad_embedded = np.empty((self.embedding.shape[1], *inputs.shape))
        grad_recurrent = 0
        grad_from_input = np.zeros_like(cell.from_input)
        grad_from_state = np.zeros_like(self.from_state)
        for step, grad_state in reversed(
            list(enumerate(grad_states.reshape(states.shape)))
        ):
            prev_state, grad_input_proj, grad_state_proj = cache.pop()
            grad_state += grad_recurrent
            grad_recurrent, grad_embedded[:, step] = cell.backward(
                grad_state, prev_state, grad_input_proj, grad_state_proj
            )
            grad_recurrent[fresh[step]] = 0
            grad_from_input += (
                cell.embedding.take(inputs[step], axis=0).T @ grad_input_proj
            )
            grad_from_state += prev_state.T @ grad_state_proj

        grad_embedding = np.array(
            [
                np.bincount(inputs.ravel(), row.ravel(), len(self.embedding))
                for row in grad_embedded
            ]
        )
        return (
            GRUNetwork(
                grad_embedding.T.astype(state.dtype),
                *np.split(grad_from_input, [-1], 1),
                grad_from_state,
                *output_grads,
            ),
            state,
        )


class _GRUCell:
    """A single GRU time step. Operates in place on per-step arrays, which fit in the CPU cache."""

    def __init__(self, network: GRUNetwork) -> None:
        # Append a constant 1 to each embedding to fold the bias into the weight matrix.
        self.embedding = np.hstack(
            [network.embedding, np.ones_like(network.embedding[:, :1])]
        )
        self.from_input = np.concatenate(
            [network.from_input, network.gate_bias], axis=1
        )
        # Pre-scale the gate weights, since sigmoid(x) = (1 + tanh(x / 2)) / 2.
        gate_scales = np.float32([0.5, 0.5, 1])[:, None, None]
        self._given = self.embedding @ (self.from_input * gate_scales)
        self._from_state = network.from_state * gate_scales
        self._to_state = network.from_state.swapaxes(1, 2).copy()
        self._to_input = network.from_input.swapaxes(1, 2).copy()

    def forward(
        self, state: np.ndarray, token_ids: np.ndarray, next_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fill `next_state`. Return the gate and candidate activations, and the projections of `state`."""
        activations = self._given.take(token_ids, axis=1)
        state_proj = state @ self._from_state
        gates, candidate = activations[:2], activations[2]
        gates += state_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += np.multiply(gates[1], state_proj[2], out=next_state)
        np.subtract(state, np.tanh(candidate, out=candidate), out=next_state)
        next_state *= gates[0]
        next_state += candidate
        return activations, state_proj

    def backward(
        self,
        grad_next_state: np.ndarray,
        state: np.ndarray,
        activations: np.ndarray,
        state_proj: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients w.r.t. the state and the embedded tokens, the latter with one column per sequence.

        Overwrites `activations` and `state_proj`, the outputs of `forward`, with the gradients w.r.t. the input
        projections and the state projections respectively.
        """
        update, reset, candidate = activations
        grad_state = grad_next_state * update
        grad_next_state -= grad_state
        update *= grad_next_state
        update *= np.subtract(state, candidate, out=state_proj[0])
        candidate *= candidate
        np.subtract(1, candidate, out=candidate)
        candidate *= grad_next_state
        reset_factor = np.subtract(1, reset, out=grad_next_state)
        reset_factor *= state_proj[2]
        np.multiply(candidate, reset, out=state_proj[2])
        np.multiply(state_proj[2], reset_factor, out=reset)
        state_proj[:2] = activations[:2]
        for term in state_proj @ self._to_state:
            grad_state += term
        update_term, reset_term, candidate_term = activations @ self._to_input
        return grad_state, (update_term + reset_term + candidate_term).T


class _HierarchicalSoftmax:
    """Two-level softmax over a batch of hidden states and their targets, stored sorted by target class.

    `_odds` holds the exponentiated logits without the biases. An exponentiated bias scales a whole column, so it is
    folded into the much smaller arrays that `_odds` is multiplied by.
    """

    def __init__(
        self, network: GRUNetwork, states: np.ndarray, targets: np.ndarray
    ) -> None:
        num_classes, class_size = network.member_bias.shape
        self._network = network
        self._order = np.argsort(
            (targets // class_size).astype(np.int16), kind="stable"
        )
        self._states, self._targets = (
            states.take(self._order, axis=0),
            targets[self._order],
        )
        self._class, member_ids = np.divmod(self._targets, class_size)
        self._runs = [
            slice(*bounds)
            for bounds in pairwise(
                np.searchsorted(self._class, np.arange(num_classes + 1)).tolist()
            )
        ]
        self._priors = np.exp(network.class_bias), np.exp(network.member_bias)

        self._odds = [
            np.empty((len(targets), width), states.dtype)
            for width in (num_classes, class_size)
        ]
        for class_rows, weights in zip(self._runs, network.to_member):
            np.dot(
                self._states[class_rows],
                network.to_class,
                out=self._odds[0][class_rows],
            )
            np.dot(self._states[class_rows], weights, out=self._odds[1][class_rows])
        for logits, weights in zip(self._odds, (network.to_class, network.to_member)):
            if np.abs(weights).max() * states.shape[1] > _MAX_LOGIT:
                np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
            np.exp(logits, out=logits)
        member_totals = [
            np.dot(self._odds[1][class_rows], priors)
            for class_rows, priors in zip(self._runs, self._priors[1])
        ]
        self._totals = self._odds[0] @ self._priors[0], np.concatenate(member_totals)
        self._places = (
            np.arange(len(targets)) * num_classes + self._class,
            np.arange(len(targets)) * class_size + member_ids,
        )

    def log_likelihoods(self) -> np.ndarray:
        biases = self._network.class_bias[self._class] + self._network.member_bias.take(
            self._targets
        )
        log_probs = np.empty(len(self._order))
        levels = zip(self._odds, self._places, self._totals)
        log_probs[self._order] = biases + sum(
            np.log(odds.take(indices)) - np.log(total)
            for odds, indices, total in levels
        )
        return log_probs

    def gradients(self, loss_mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gradients w.r.t. the states, then the four output-layer arrays. Overwrites `_odds`."""
        network, (class_priors, member_priors) = self._network, self._priors
        target_priors = class_priors[self._class], member_priors.take(self._targets)
        for odds, indices, total, prior in zip(
            self._odds, self._places, self._totals, target_priors
        ):
            odds *= (loss_mask[self._order] / total)[:, None]
            odds.ravel()[indices] -= loss_mask[self._order] / prior
        class_weights_t = (network.to_class * class_priors).T.copy()
        member_weights_t = (
            (network.to_member * member_priors[:, None]).swapaxes(1, 2).copy()
        )

        grad_sorted_states = np.empty_like(self._states)
        ones = np.ones(len(self._states), self._states.dtype)
        grad_to_class, grad_to_member, grad_member_bias = map(
            np.zeros_like, (network.to_class, network.to_member, member_priors)
        )
        for class_id, class_rows in enumerate(self._runs):
            states = self._states[class_rows].T
            grad_class = self._odds[0][class_rows]
            grad_member = self._odds[1][class_rows]
            np.add(
                np.dot(grad_class, class_weights_t),
                np.dot(grad_member, member_weights_t[class_id]),
                out=grad_sorted_states[class_rows],
            )
            grad_to_class += np.dot(states, grad_class)
            grad_to_member[class_id], grad_member_bias[class_id] = np.dot(
                states, grad_member
            ), np.dot(ones[class_rows], grad_member)
        indices = np.empty_like(self._order)
        indices[self._order] = np.arange(len(indices))
        class_param_grads = (
            grad_to_class * class_priors,
            ones @ self._odds[0] * class_priors,
        )
        member_param_grads = (
            grad_to_member * member_priors[:, None],
            grad_member_bias * member_priors,
        )
        return (
            grad_sorted_states.take(indices, axis=0),
            *class_param_grads,
            *member_param_grads,
        )


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    _MOMENTUM, _SCALE_MOMENTUM, _LEAST_SCALE, _FEWEST_WINDOWS = 0.9, 0.99, 1e-5, 100

    def __init__(
        self, network: GRUNetwork, window: int, lanes: int, learning_rate: float
    ) -> None:
        self.weights, self.tokens = network.flat(), 0
        self._network = network.backed_by(self.weights)
        self._window = window
        self._lanes = lanes
        self._mean, self._square, self._updates = (
            np.zeros_like(self.weights),
            np.zeros_like(self.weights),
            0,
        )
        self._learning_rate = learning_rate

    def learn(self, inputs: np.ndarray, targets: np.ndarray, fresh: np.ndarray) -> None:
        """Train for one pass over a token stream, split into parallel sequences (lanes), with one update per window."""
        lanes = max(
            1, min(self._lanes, len(inputs) // (self._window * self._FEWEST_WINDOWS))
        )
        streams = (inputs, targets, fresh, np.ones(len(inputs), bool))
        streams = [
            np.pad(values, (0, -len(values) % lanes)).reshape(lanes, -1).T.copy()
            for values in streams
        ]
        state = np.zeros((lanes, self._network.to_class.shape[0]), np.float32)
        for start in range(0, len(streams[0]), self._window):
            grads, state = self._network.gradients(
                *(values[start : start + self._window] for values in streams), state
            )
            # Smaller batches give noisier gradients, so scale the learning rate down.
            self._update(
                grads.flat() / (lanes * self._window),
                self._learning_rate * (lanes / self._lanes) ** 0.5,
            )
        self.tokens += len(inputs)

    def _update(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one Adam step. Overwrites `gradient`."""
        self._updates += 1
        self._mean -= gradient
        self._mean *= self._MOMENTUM
        self._mean += gradient
        scale = np.abs(gradient, out=gradient)
        scale += self._LEAST_SCALE
        scale *= scale
        self._square *= self._SCALE_MOMENTUM
        self._square += np.multiply(scale, 1 - self._SCALE_MOMENTUM, out=scale)
        step = np.divide(self._mean, np.sqrt(self._square, out=scale), out=scale)
        step *= (
            learning_rate
            * (1 - self._SCALE_MOMENTUM**self._updates) ** 0.5
            / (1 - self._MOMENTUM**self._updates)
        )
        self.weights -= step
