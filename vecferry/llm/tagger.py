"""A BiLSTM-CRF tagger (Lample et al., 2016), small enough to run on every character.

The gates and cell use clipping instead of sigmoid and tanh, which is several times faster in NumPy.
Arrays are time-major with the batch axis last. LSTM arrays also have a direction axis.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Tag for characters outside any span.
OUTSIDE = 0

_EMBEDDING_SIZE, _HIDDEN_SIZE = 7, 12
_HIDDEN = slice(_EMBEDDING_SIZE, -1)
_INPUT_GATE, _FORGET_GATE, _OUTPUT_GATE, _CANDIDATE = (
    slice(i * _HIDDEN_SIZE, (i + 1) * _HIDDEN_SIZE) for i in range(4)
)
_GATES = slice(0, 3 * _HIDDEN_SIZE)


class Tagger(NamedTuple):
    """Model weights.

    The LSTM and emission layers read from a vector of embedding, hidden state and a constant 1
    for the bias. ``transitions[i, j]`` is the score of tag j following tag i.
    """

    embeddings: np.ndarray
    lstm: np.ndarray
    emissions: np.ndarray
    transitions: np.ndarray


def decode(tagger: Tagger, chars: np.ndarray) -> np.ndarray:
    """Return the best tag sequence for each column of character classes, using Viterbi decoding."""
    scores = _emission_scores(tagger, chars, _steps(tagger, chars))
    transitions = tagger.transitions
    outside_score = scores[0, OUTSIDE].copy()
    for previous, current in zip(scores, scores[1:]):
        outside_score = outside_score + transitions[OUTSIDE, OUTSIDE] + current[OUTSIDE]
        current += (previous[:, None] + transitions[:, :, None]).max(axis=0)

    tags = np.full(chars.shape, OUTSIDE, np.uint8)
    tagged_idx = np.flatnonzero(scores[-1].max(axis=0) > outside_score)
    next_transition = 0
    for t in reversed(range(len(chars)) if len(tagged_idx) else ()):
        tags[t, tagged_idx] = best = (
            scores[t][:, tagged_idx] + next_transition
        ).argmax(axis=0)
        next_transition = transitions[:, best]
    return tags


def train(
    chars: np.ndarray,
    tags: np.ndarray,
    n_classes: int,
    n_tags: int,
    *,
    steps: int,
    seed: int = 0
) -> Tagger:
    """Fit a tagger to columns of character classes and their tags, using Adam on the CRF loss."""
    rng = np.random.default_rng(seed)
    tagger = init_tagger(n_classes, n_tags, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(chars.shape[1], size=64)
        _, gradients = loss_and_gradients(tagger, chars[:, batch], tags[:, batch])
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        learning_rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
        learning_rate *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for weights, gradient, m, v in zip(
            tagger, gradients, first_moments, second_moments
        ):
            gradient = gradient / max(1, norm / 5)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return tagger


def init_tagger(n_classes: int, n_tags: int, rng: np.random.Generator) -> Tagger:
    n_inputs = _EMBEDDING_SIZE + _HIDDEN_SIZE + 1
    lstm = rng.normal(0, 0.08, (2, 4 * _HIDDEN_SIZE, n_inputs))
    lstm[:, _GATES, -1] = 0.5
    lstm[:, _FORGET_GATE, -1] = 0.8
    weights = (
        rng.normal(0, 1, (_EMBEDDING_SIZE, n_classes)),
        lstm,
        rng.normal(0, 0.3, (2, n_tags, _HIDDEN_SIZE + 1)),
        4 * (np.eye(n_tags) - 1),
    )
    return Tagger(*(array.astype(np.float32) for array in weights))


def loss_and_gradients(
    tagger: Tagger, chars: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the mean negative log-likelihood of the tags and its backpropagated gradients."""
    history = [tuple(array.copy() for array in step) for step in _steps(tagger, chars)]
    scores = _emission_scores(tagger, chars, history)
    loss, d_scores, d_transitions = _crf_loss(scores, tagger.transitions, tags)

    states, gates, cells = (np.stack(arrays) for arrays in zip(*history))
    inputs = states.copy()
    previous_cells = np.zeros_like(cells)
    inputs[0, :, _HIDDEN] = 0
    inputs[1:, :, _HIDDEN], previous_cells[1:] = states[:-1, :, _HIDDEN], cells[:-1]
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_hidden = tagger.emissions[:, :, :-1].mT @ d_scores

    # Derivative of the cell (or the hidden state, for the output gate) with respect to each gate.
    d_gates = np.concatenate(
        [gates[:, :, _CANDIDATE], previous_cells, cells, gates[:, :, _INPUT_GATE]],
        axis=2,
    )
    d_gates *= (np.abs(gates) < 1) & (gates != 0)
    is_unclipped = np.abs(cells) < 1
    d_inputs = np.zeros((len(chars) + 1, *inputs.shape[1:]), inputs.dtype)
    d_cell = np.zeros_like(cells[0])
    for t in reversed(range(len(chars))):
        d_state = d_hidden[t] + d_inputs[t + 1, :, _HIDDEN]
        d_cell = (d_cell + d_state * gates[t, :, _OUTPUT_GATE]) * is_unclipped[t]
        d_gates[t] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
        np.matmul(tagger.lstm.mT, d_gates[t], out=d_inputs[t])
        d_cell *= gates[t, :, _FORGET_GATE]

    d_embedded = (
        d_inputs[:-1, 0, :_EMBEDDING_SIZE] + d_inputs[-2::-1, 1, :_EMBEDDING_SIZE]
    )
    one_hot = np.eye(tagger.embeddings.shape[1], dtype=inputs.dtype)[chars]
    return loss, Tagger(
        (d_embedded @ one_hot).sum(axis=0),
        (d_gates @ inputs.mT).sum(axis=0),
        (d_scores @ states[:, :, _EMBEDDING_SIZE:].mT).sum(axis=0),
        d_transitions,
    )


def _steps(tagger: Tagger, chars: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the state, gates and cell of both directions per time step. The arrays are reused."""
    n_inputs = tagger.lstm.shape[2]
    n_texts = chars.shape[1]
    dtype = tagger.lstm.dtype
    state = np.zeros((2, n_inputs, n_texts), dtype)
    state[:, -1] = 1
    gates = np.empty((2, 4 * _HIDDEN_SIZE, n_texts), dtype)
    cell = np.zeros((2, _HIDDEN_SIZE, n_texts), dtype)
    hidden = state[:, _HIDDEN]
    gate_values = gates[:, _GATES]
    candidate = gates[:, _CANDIDATE]
    for step_chars in zip(chars, chars[::-1]):
        for embedded, classes in zip(state[:, :_EMBEDDING_SIZE], step_chars):
            tagger.embeddings.take(classes, axis=1, out=embedded, mode="clip")
        np.matmul(tagger.lstm, state, out=gates)
        gate_values.clip(0, 1, out=gate_values)
        candidate.clip(-1, 1, out=candidate)
        cell *= gates[:, _FORGET_GATE]
        cell += np.multiply(gates[:, _INPUT_GATE], candidate, out=hidden)
        cell.clip(-1, 1, out=cell)
        np.multiply(gates[:, _OUTPUT_GATE], cell, out=hidden)
        yield state, gates, cell


def _emission_scores(tagger: Tagger, chars: np.ndarray, steps) -> np.ndarray:
    scores = np.zeros(
        (len(chars), len(tagger.transitions), chars.shape[1]), tagger.lstm.dtype
    )
    for t, (state, _, _) in enumerate(steps):
        forward, backward = tagger.emissions @ state[:, _EMBEDDING_SIZE:]
        scores[t] += forward
        scores[-1 - t] += backward
    return scores


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute loss and gradients (expected minus observed counts) by scaled forward-backward."""
    n_tags, n_texts = scores.shape[1:]
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_emissions = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty((len(scores), 1, n_texts))
    for t in range(len(scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_emissions /= scales
    for t in reversed(range(1, len(scores))):
        backward[t - 1] = exp_transitions @ (exp_emissions[t] * backward[t])

    observed = tags[:, None] == np.arange(n_tags)[:, None]
    pairs = tags[:-1].astype(np.int64) * n_tags + tags[1:]
    observed_transitions = np.bincount(pairs.ravel(), minlength=n_tags**2).reshape(
        n_tags, n_tags
    )
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - shifted[observed].sum()
        - (observed_transitions * transitions).sum()
    )
    d_scores = ((forward * backward - observed) / n_texts).astype(scores.dtype)
    return (
        loss / n_texts,
        d_scores,
        (expected_transitions - observed_transitions) / n_texts,
    )
