"""A character-level BiLSTM-CRF tagger (Lample et al., 2016), with training and inference in NumPy.

Arrays have shape (step, direction, unit, window), so each step is one matrix product over a batch of windows. Tags use
BIO encoding: 0 is outside any span, and kind ``k`` begins with tag ``2k + 1`` and continues with ``2k + 2``. The
activations are the piecewise linear hard sigmoid and hard tanh, because the smooth ones would dominate inference time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ALPHABET_SIZE = 129
EMBEDDING_UNITS, HIDDEN_UNITS = 8, 12
GATE_SLOPE = 0.2
# A higher learning rate saturates the hard gates, where their gradient is zero.
TRAINING_STEPS = 1000
BATCH_WINDOWS = 48
LEARNING_RATE = 0.007
MAX_GRADIENT_NORM = 300.0


class Tagger(NamedTuple):
    """Model weights. Per direction, ``gates`` stacks the input, forget and output gates and the cell candidate."""

    embeddings: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_tags: int, rng: np.random.Generator) -> "Tagger":
        embeddings = rng.normal(0, 0.5, (ALPHABET_SIZE, EMBEDDING_UNITS))
        gates = rng.normal(
            0, 0.25, (2, 4 * HIDDEN_UNITS, HIDDEN_UNITS + EMBEDDING_UNITS + 1)
        )
        gates[:, HIDDEN_UNITS : 2 * HIDDEN_UNITS, -1] = 1
        readout = rng.normal(0, 0.2, (2, n_tags, HIDDEN_UNITS))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (embeddings, gates, readout, np.zeros((n_tags, n_tags)))
            )
        )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack((sequence, sequence[::-1]), axis=1)


def _run_lstm_steps(
    tagger: Tagger, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the inputs, gate activations, cell state and hidden state per step, in buffers the next step overwrites.

    When a step is yielded, the new hidden state has already replaced the previous one at the start of the inputs.
    """
    weights = tagger.gates.copy()
    n_windows = symbols.shape[1]
    weights[:, : 3 * HIDDEN_UNITS] *= GATE_SLOPE
    weights[:, : 3 * HIDDEN_UNITS, -1] += 0.5
    inputs = np.zeros((2, weights.shape[2], n_windows), np.float32)
    inputs[:, -1] = 1
    gates = np.empty((2, 4 * HIDDEN_UNITS, n_windows), np.float32)
    cell, scratch = np.zeros((2, 2, HIDDEN_UNITS, n_windows), np.float32)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    hidden = inputs[:, :HIDDEN_UNITS]
    sigmoid_gates = gates[:, : 3 * HIDDEN_UNITS]
    for step_symbols in _stack_bidirectional(symbols):
        inputs[:, HIDDEN_UNITS:-1] = tagger.embeddings.take(
            step_symbols, axis=0
        ).swapaxes(1, 2)
        np.matmul(weights, inputs, out=gates)
        sigmoid_gates.clip(0, 1, out=sigmoid_gates)
        cell *= forget_gate
        cell += np.multiply(
            input_gate, candidate.clip(-1, 1, out=candidate), out=scratch
        )
        np.multiply(cell.clip(-1, 1, out=scratch), output_gate, out=hidden)
        yield inputs, gates, cell, hidden


def _sum_directions(by_direction: np.ndarray) -> np.ndarray:
    return by_direction[:, 0] + by_direction[::-1, 1]


def compute_emissions(tagger: Tagger, symbols: np.ndarray) -> np.ndarray:
    """Return emission scores of shape (step, tag, window) for symbols of shape (step, window)."""
    emissions = np.zeros(
        (len(symbols), len(tagger.transitions), symbols.shape[1]), np.float32
    )
    for step, (*_, hidden) in enumerate(_run_lstm_steps(tagger, symbols)):
        forward_scores, backward_scores = tagger.readout @ hidden
        emissions[step] += forward_scores
        emissions[-1 - step] += backward_scores
    return emissions


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed tag and transition counts, using the scaled forward-backward algorithm."""
    potentials = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
    )
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = potentials.copy()
    backward = potentials.copy()
    for step in range(1, len(emissions)):
        forward[step] *= exp_transitions.T @ (
            forward[step - 1] / forward[step - 1].sum(axis=0)
        )
        backward[-1 - step] *= exp_transitions @ (
            backward[-step] / backward[-step].sum(axis=0)
        )
    backward_messages = exp_transitions @ backward[1:]
    normalizers = (forward[:-1] * backward_messages).sum(axis=1, keepdims=True)
    marginals = np.concatenate(
        (
            forward[:-1] * backward_messages / normalizers,
            [forward[-1] / forward[-1].sum(axis=0)],
        )
    )
    expected = exp_transitions * (
        (forward[:-1] / normalizers) @ backward[1:].swapaxes(1, 2)
    ).sum(axis=0)
    observed = np.bincount(
        (tags[:-1] * len(exp_transitions) + tags[1:]).ravel(),
        minlength=exp_transitions.size,
    ).reshape(exp_transitions.shape)
    marginals -= tags[:, None] == np.arange(len(exp_transitions))[:, None]
    return marginals.astype(np.float32), expected - observed


def compute_gradients(tagger: Tagger, symbols: np.ndarray, tags: np.ndarray) -> Tagger:
    """Compute the gradient of the negative log-likelihood of ``tags`` using backpropagation through time."""
    history = [
        [state.copy() for state in states]
        for states in _run_lstm_steps(tagger, symbols)
    ]
    inputs, gates, cells, hidden = map(np.array, zip(*history))
    inputs[1:, :, :HIDDEN_UNITS], inputs[0, :, :HIDDEN_UNITS] = hidden[:-1], 0
    grad_emissions, grad_transitions = _crf_gradients(
        _sum_directions(tagger.readout @ hidden), tagger.transitions, tags
    )
    grad_emissions = _stack_bidirectional(grad_emissions)
    grad_hidden = tagger.readout.swapaxes(1, 2) @ grad_emissions

    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    cell_activations = cells.clip(-1, 1)
    prev_cells = np.concatenate((np.zeros_like(cells[:1]), cells[:-1]))
    dhidden_dcell = output_gate * (np.abs(cells) < 1)
    grad_gates = np.float32(GATE_SLOPE) * ((gates > 0) & (gates < 1))
    grad_input_gate, grad_forget_gate, grad_output_gate, grad_candidate = np.split(
        grad_gates, 4, axis=2
    )
    grad_input_gate *= candidate
    grad_forget_gate *= prev_cells
    grad_output_gate *= cell_activations
    grad_candidate[:] = input_gate * (np.abs(candidate) < 1)
    recurrent_weights = np.ascontiguousarray(
        tagger.gates[:, :, :HIDDEN_UNITS].swapaxes(1, 2)
    )
    grad_recurrent = grad_cell = 0
    for step in reversed(range(len(symbols))):
        grad_output = grad_hidden[step] + grad_recurrent
        grad_cell = grad_cell + grad_output * dhidden_dcell[step]
        grad_gates[step] *= np.concatenate(
            (grad_cell, grad_cell, grad_output, grad_cell), axis=1
        )
        grad_recurrent = recurrent_weights @ grad_gates[step]
        grad_cell = grad_cell * forget_gate[step]

    grad_inputs = tagger.gates[:, :, HIDDEN_UNITS:-1].swapaxes(1, 2) @ grad_gates
    symbol_ids = _stack_bidirectional(symbols).ravel()
    return Tagger(
        np.column_stack(
            [
                np.bincount(symbol_ids, grad_unit.ravel(), ALPHABET_SIZE)
                for grad_unit in np.moveaxis(grad_inputs, 2, 0)
            ]
        ),
        (grad_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
        (grad_emissions @ hidden.swapaxes(2, 3)).sum(axis=0),
        grad_transitions,
    )


def train(
    symbols: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on inputs of shape (step, window), using Adam with gradient clipping and learning rate decay."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.untrained(n_tags, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(symbols.shape[1], size=BATCH_WINDOWS)
        step_size = (
            LEARNING_RATE
            * min(1, 2 - 2 * step / steps)
            * np.sqrt(1 - 0.98**step)
            / (1 - 0.9**step)
        )
        grads = compute_gradients(
            tagger, symbols[:, batch], tags[:, batch].astype(np.int64)
        )
        norm = max(np.sqrt(sum((grad**2).sum() for grad in grads)), MAX_GRADIENT_NORM)
        for weights, grad, first_moment, second_moment in zip(
            tagger, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.02 * ((grad / norm) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return tagger


def may_contain_span(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return whether each window's best path outscores the all-outside path, using Viterbi without backpointers."""
    best_scores = np.full(emissions.shape[1:], -np.inf, emissions.dtype)
    best_scores[0] = 0
    outside_scores = best_scores[0].copy()
    candidate_scores = np.empty((len(best_scores), *best_scores.shape), emissions.dtype)
    tiled_transitions = np.broadcast_to(
        transitions[:, :, None], candidate_scores.shape
    ).copy()
    for step_emissions in (*emissions, np.zeros_like(best_scores)):
        np.add(best_scores[:, None], tiled_transitions, out=candidate_scores).max(
            axis=0, out=best_scores
        )
        best_scores += step_emissions
        outside_scores += transitions[0, 0]
        outside_scores += step_emissions[0]
    return best_scores[0] > outside_scores


def viterbi(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for concatenated sequences of shape (position, tag), with tag 0 before and after each."""
    order = np.argsort(-lengths, kind="stable")
    offsets = (np.cumsum(lengths) - lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    best_scores = np.full((len(lengths), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.empty(emissions.shape, np.int8)
    for step, n_active in enumerate(active_counts):
        candidate_scores = best_scores[:n_active, None, :] + transitions.T
        backpointers[offsets[:n_active] + step] = candidate_scores.argmax(axis=2)
        best_scores[:n_active] = (
            candidate_scores.max(axis=2) + emissions[offsets[:n_active] + step]
        )
    tags = np.empty(len(emissions), np.int8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step, n_active in reversed(list(enumerate(active_counts))):
        tags[offsets[:n_active] + step] = current_tags[:n_active]
        current_tags[:n_active] = backpointers[
            offsets[:n_active] + step, current_tags[:n_active]
        ]
    return tags
