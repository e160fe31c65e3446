"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Symbol sequences are processed in batches. Hidden states are laid out as (unit, batch), so that each gate is one
contiguous block.
"""

from typing import NamedTuple

import numpy as np

from snpwinnow.llm.kernels.arrays import (
    flag_group_starts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Maximum batch size (one lane per sequence), and the approximate number of predictions per scoring iteration.
_MAX_LANES = 512
_SCORED_AT_ONCE = 8192

# Documents long enough to reduce the batch size below the target are scored in chunks of at least _PIECE symbols.
# A chunk's initial state matches the previous chunk's final state within the tolerance, roughly the rounding error.
_TARGET_LANES = 256
_PIECE = 1024
_CONVERGENCE_TOLERANCE = 1e-6

# Short inputs use a smaller batch size so that they still get about this many optimizer steps.
_MIN_UPDATES = 150

# Adam decay rates and epsilon (Kingma and Ba, 2015), and the gradient clipping threshold.
_MOMENTUM = 0.9
_VARIANCE_DECAY = 0.99
_EPSILON = 1e-5
_MAX_GRADIENT_NORM = 1.0

# Hidden states lie in [-1, 1], which bounds the logits. Up to this bound, softmax is safe without subtracting the max.
_MAX_SAFE_LOGIT = 70


class _ParameterViews(NamedTuple):
    """Views into a flat parameter vector. The gates are stacked in the order reset, update, candidate.

    The last column of ``from_input``, ``to_class`` and ``to_symbol`` is the bias, multiplied by a constant 1 input.
    """

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


def _softmax(
    weights: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    may_overflow: bool,
    weight_grad: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the target log-probabilities. If ``weight_grad`` is given, fill it and also return the state gradients."""
    logits = weights @ states.T
    target_indices = targets * len(targets) + np.arange(len(targets))
    if may_overflow:
        logits -= logits.max(axis=0)
    target_logits = logits.take(target_indices)
    scores = np.exp(logits, out=logits)
    normalizers = np.ones(len(scores), scores.dtype) @ scores
    if weight_grad is None:
        return target_logits - np.log(normalizers), None
    scores *= 1 / normalizers
    scores.ravel()[target_indices] -= 1
    np.matmul(scores, states, out=weight_grad)
    return target_logits - np.log(normalizers), scores.T @ weights[:, :-1]


class RecurrentModel:
    """A GRU architecture over a vocabulary sorted by descending unigram weight (``masses``).

    Parameters are stored separately as a flat vector. ``end`` is the end-of-document symbol and resets the hidden state
    when read. Each class covers an equal share of the square roots of the unigram weights, which keeps both softmaxes
    small (Zweig and Makarychev, 2013).
    """

    def __init__(self, masses: np.ndarray, end: int, hidden: int, n_classes: int):
        self.masses = masses
        self.end = end
        self.hidden = hidden
        sqrt_masses = np.sqrt(masses)
        is_class_start = flag_group_starts(
            np.floor(
                (np.cumsum(sqrt_masses) - sqrt_masses) / sqrt_masses.sum() * n_classes
            )
        )
        self.class_of = (np.cumsum(is_class_start) - 1).astype(np.uint16)
        self.class_offsets = np.append(np.flatnonzero(is_class_start), len(masses))
        vocab_size = len(masses)
        gate_dim = 3 * hidden
        class_dim = len(self.class_offsets) - 1
        dim_with_bias = hidden + 1
        self._shapes = [
            (vocab_size, hidden),
            (gate_dim, dim_with_bias),
            (gate_dim, hidden),
            (class_dim, dim_with_bias),
            (vocab_size, dim_with_bias),
        ]
        self._borders = lengths_to_offsets(
            [rows * columns for rows, columns in self._shapes]
        )

    def _layers(self, flat: np.ndarray) -> _ParameterViews:
        return _ParameterViews(
            *map(np.reshape, np.split(flat, self._borders[1:-1]), self._shapes)
        )

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution regardless of context."""
        parameters = np.zeros(self._borders[-1], np.float32)
        rng = np.random.default_rng(seed)
        layers = self._layers(parameters)
        layers.embedding[:] = rng.normal(0, 0.1, layers.embedding.shape)
        for matrix in (layers.from_input, layers.from_state):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        # Vary the update gate biases so that units start with different memory timescales.
        layers.from_input[:, -1] = np.pad(np.linspace(-1, 3, self.hidden), self.hidden)
        class_masses = np.add.reduceat(self.masses, self.class_offsets[:-1])
        layers.to_class[:, -1] = np.log(class_masses / class_masses.sum())
        layers.to_symbol[:, -1] = np.log(self.masses / class_masses[self.class_of])
        return parameters

    def _embed(self, layers: _ParameterViews, inputs: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [layers.embedding, np.ones_like(layers.embedding[:, 0])]
        ).take(inputs, axis=0)

    def _recur(
        self,
        layers: _ParameterViews,
        inputs: np.ndarray,
        state: np.ndarray,
        cache: list | None = None,
    ) -> np.ndarray:
        """Run the forward pass and return the hidden states as (step, batch, unit), each with a constant 1 appended.

        If ``cache`` is given, append the activations needed for the backward pass to it.
        """
        size = self.hidden
        state = state[:, : self.hidden].T.copy()
        states = np.ones((*inputs.shape, size + 1), state.dtype)
        steps = zip(
            self._embed(layers, inputs),
            (inputs != self.end).astype(state.dtype),
            states[..., :size],
        )
        for embedded, carry_mask, output in steps:
            prev_state = state * carry_mask
            input_proj = layers.from_input @ embedded.T
            state_proj = layers.from_state @ prev_state
            gates = input_proj[: 2 * size]
            candidate = input_proj[2 * size :]
            reset_term = state_proj[2 * size :]
            gates += state_proj[: 2 * size]
            # Compute the sigmoid in place via tanh, which cannot overflow.
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            reset_term *= gates[:size]
            candidate += reset_term
            np.tanh(candidate, out=candidate)
            update_term = prev_state - candidate
            update_term *= gates[size:]
            state = candidate + update_term
            output[:] = state.T
            if cache is not None:
                cache.append(
                    (
                        embedded,
                        carry_mask,
                        prev_state,
                        gates[:size],
                        gates[size:],
                        candidate,
                        reset_term,
                        update_term,
                    )
                )
        return states

    def _recur_back(
        self,
        layers: _ParameterViews,
        inputs: np.ndarray,
        cache: list,
        errors: np.ndarray,
        grads: _ParameterViews,
    ) -> None:
        """Backpropagate the state gradients (``errors``) through time into ``grads``, truncated to this window."""
        size, batch_size = self.hidden, inputs.shape[1]
        input_grads = np.empty((size, *inputs.shape), errors.dtype)
        state_grad = np.zeros((size, batch_size), errors.dtype)
        gate_grads = np.empty((3 * size, batch_size), errors.dtype)
        reset_grad, update_grad, candidate_grad = np.split(gate_grads, 3)
        for step in reversed(range(len(cache))):
            (
                embedded,
                carry_mask,
                prev_state,
                reset,
                update,
                candidate,
                reset_term,
                update_term,
            ) = cache[step]
            state_grad += errors[step].T
            direct_grad = state_grad * update
            state_grad -= direct_grad
            np.multiply(state_grad, update_term, out=update_grad)
            np.multiply(state_grad, 1 - candidate * candidate, out=candidate_grad)
            np.multiply(candidate_grad * reset_term, 1 - reset, out=reset_grad)
            grads.from_input[:] += gate_grads @ embedded
            input_grads[:, step] = layers.from_input[:, :-1].T @ gate_grads
            candidate_grad *= reset
            grads.from_state[:] += gate_grads @ prev_state.T
            state_grad = layers.from_state.T @ gate_grads
            state_grad += direct_grad
            state_grad *= carry_mask
        symbols = inputs.ravel().astype(np.intp)
        grads.embedding.T[:] = [
            np.bincount(symbols, unit_grads.ravel(), len(self.masses))
            for unit_grads in input_grads
        ]

    def _predict(
        self,
        layers: _ParameterViews,
        states: np.ndarray,
        targets: np.ndarray,
        grads: _ParameterViews | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return ``log P(class) + log P(symbol | class)`` for each target.

        If ``grads`` is given, fill its output layer gradients and also return the state gradients.
        """
        order = np.argsort(self.class_of.take(targets), kind="stable")
        states = states.take(order, axis=0)
        targets = targets[order].astype(np.intp)
        classes = self.class_of[targets].astype(np.intp)
        logit_bounds = (
            np.abs(weights) @ np.ones_like(weights[0])
            for weights in (layers.to_class, layers.to_symbol)
        )
        may_overflow = max(map(np.max, logit_bounds)) > _MAX_SAFE_LOGIT

        log_probs, state_grads = _softmax(
            layers.to_class, states, classes, may_overflow, grads and grads.to_class
        )
        row_offsets = lengths_to_offsets(np.bincount(classes)).tolist()
        class_offsets = self.class_offsets.tolist()
        targets -= self.class_offsets[classes]
        for rows, members in zip(
            map(slice, row_offsets, row_offsets[1:]),
            map(slice, class_offsets, class_offsets[1:]),
        ):
            if rows.start < rows.stop:
                weight_grad = grads and grads.to_symbol[members]
                log_prob, state_grad = _softmax(
                    layers.to_symbol[members],
                    states[rows],
                    targets[rows],
                    may_overflow,
                    weight_grad,
                )
                log_probs[rows] += log_prob
                if grads:
                    state_grads[rows] += state_grad
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], grads and state_grads.take(
            inverse_order, axis=0
        )

    def gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final state for a (step, batch) window. Target -1 is padding."""
        layers = self._layers(parameters)
        gradient = np.zeros_like(parameters)
        cache = []
        grads = self._layers(gradient)
        pad_indices = np.flatnonzero(targets < 0)
        states = self._recur(layers, inputs, state, cache)
        final_state = states[-1].copy()
        states = states.reshape(targets.size, -1)
        states[pad_indices] = 0
        log_probs, state_grads = self._predict(
            layers, states, np.maximum(targets.ravel(), 0), grads
        )
        log_probs[pad_indices] = state_grads[pad_indices] = 0
        self._recur_back(
            layers, inputs, cache, state_grads.reshape(*targets.shape, -1), grads
        )
        gradient /= targets.size - len(pad_indices)
        return (
            -float(log_probs.sum()) / (targets.size - len(pad_indices)),
            gradient,
            final_state,
        )

    def train(
        self,
        parameters: np.ndarray,
        symbols: np.ndarray,
        bptt_steps: int,
        rates: tuple[float, float],
    ) -> np.ndarray:
        """Train for one epoch over concatenated documents and return the updated parameters.

        Backpropagation is truncated to ``bptt_steps``. The learning rate changes linearly from ``rates[0]`` to
        ``rates[1]``.
        """
        batch_size = min(_MAX_LANES, len(symbols) // (bptt_steps * _MIN_UPDATES) + 1)
        padded = np.pad(
            symbols.astype(np.int32),
            (0, -len(symbols) % batch_size),
            constant_values=-1,
        )
        targets = padded.reshape(batch_size, -1).T.copy()
        inputs = (
            np.append(self.end, np.maximum(padded[:-1], 0))
            .reshape(batch_size, -1)
            .T.copy()
        )

        parameters, state = parameters.copy(), np.zeros(
            (batch_size, self.hidden), parameters.dtype
        )
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for iteration, window_start in enumerate(range(0, len(targets), bptt_steps), 1):
            window = slice(window_start, window_start + bptt_steps)
            _, gradient, state = self.gradient(
                parameters, inputs[window], targets[window], state
            )
            gradient *= _MAX_GRADIENT_NORM / max(
                _MAX_GRADIENT_NORM, float(np.linalg.norm(gradient))
            )
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _VARIANCE_DECAY) * (
                gradient * gradient - second_moment
            )
            learning_rate = rates[0] + (rates[1] - rates[0]) * window_start / len(
                targets
            )
            learning_rate *= (1 - _VARIANCE_DECAY**iteration) ** 0.5 / (
                1 - _MOMENTUM**iteration
            )
            parameters -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
            )
        return parameters

    def _entry_states(
        self,
        layers: _ParameterViews,
        inputs: np.ndarray,
        starts: np.ndarray,
        size: int,
        has_next: np.ndarray,
    ) -> np.ndarray:
        """Compute each chunk's initial hidden state by fixed-point iteration.

        ``has_next`` marks the chunks that have the full ``size`` and a successor. Chunks run in batches, starting from
        zero states, and a chunk is recomputed whenever its predecessor's final state changes. The earliest chunk of
        each pass is always final, which guarantees termination. Because the gates forget distant context, two passes
        are usually enough regardless of document length.
        """
        initial_states = np.zeros((len(starts), self.hidden), layers.embedding.dtype)
        is_stale = has_next.copy()
        while len(chunks := np.flatnonzero(is_stale)[:_MAX_LANES]):
            final_states = initial_states[chunks]
            for steps in np.split(
                np.arange(size)[:, None], range(_PIECE, size, _PIECE)
            ):
                final_states = self._recur(
                    layers, inputs[starts[chunks] + steps], final_states
                )[-1, :, : self.hidden]
            changed = (
                np.abs(final_states - initial_states[chunks + 1]).max(axis=1)
                > _CONVERGENCE_TOLERANCE
            )
            next_chunks = chunks[changed] + 1
            is_stale[chunks] = False
            initial_states[next_chunks], is_stale[next_chunks] = (
                final_states[changed],
                has_next[next_chunks],
            )
        return initial_states

    def _score_pieces(
        self,
        layers: _ParameterViews,
        stream: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        state: np.ndarray,
    ) -> np.ndarray:
        """Return the log-probability of each chunk in a batch sorted by descending ``sizes``.

        ``stream`` holds the inputs in its first row and the targets in its second.
        """
        totals, position = np.zeros(len(starts)), 0
        while n_active := np.count_nonzero(sizes > position):
            steps = np.arange(
                position, min(position + _SCORED_AT_ONCE // n_active + 1, sizes[0])
            )[:, None]
            inputs, targets = stream.take(
                starts[:n_active] + steps, axis=1, mode="clip"
            )
            states = self._recur(layers, inputs, state[:n_active])
            log_probs = self._predict(
                layers, states.reshape(targets.size, -1), targets.ravel()
            )[0].reshape(targets.shape)
            totals[:n_active] += log_probs.sum(
                axis=0, dtype=np.float64, where=steps < sizes[:n_active]
            )
            state = states[-1]
            position = position + len(steps)
        return totals

    def log_likelihoods(
        self, parameters: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each document's natural log-likelihood, carrying the hidden state across the whole document."""
        chunk_size = max(_PIECE, len(symbols) // _TARGET_LANES)
        layers = self._layers(parameters)
        doc_starts = lengths_to_offsets(lengths)[:-1]
        n_chunks = -(-lengths // chunk_size)
        stream = np.stack([np.roll(symbols, 1), symbols])
        stream[0, doc_starts] = self.end
        doc_ids = parent_indices(n_chunks)
        chunk_offsets = chunk_size * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        starts = doc_starts[doc_ids] + chunk_offsets
        remaining = lengths[doc_ids] - chunk_offsets
        initial_states = self._entry_states(
            layers, stream[0], starts, chunk_size, remaining > chunk_size
        )

        sizes = np.minimum(remaining, chunk_size)
        log_probs = np.empty(len(starts))
        for chunks in np.split(
            np.argsort(-sizes, kind="stable"), range(_MAX_LANES, len(sizes), _MAX_LANES)
        ):
            log_probs[chunks] = self._score_pieces(
                layers, stream, starts[chunks], sizes[chunks], initial_states[chunks]
            )
        return np.bincount(doc_ids, log_probs, len(lengths))
