"""Forward and backward passes for a bidirectional GRU with attention pooling.

The input vector for each distinct word concatenates its word embedding with the sum of its
character n-gram embeddings. Texts are split into overlapping windows, and the GRU processes each
window in both directions. Each time step produces an attention weight and a logit, and the logit
of a window or a whole text is the attention-weighted mean of its per-step logits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sliceload.llm.words import concat_ranges

Weights = dict[str, np.ndarray]

WINDOW_SIZE = 32
WINDOW_OVERLAP = 8

# Pooling is smoothed toward a prior: _PRIOR_MASS is added to the total attention mass, and
# _PRIOR_LOGIT is the resulting logit when there is no other evidence.
_PRIOR_MASS = 16.0
_PRIOR_LOGIT = -5.0


@dataclass(frozen=True)
class EmbeddingInputs:
    """Indices of the embeddings summed into each of ``n_rows`` input vectors. Row 0 is all zero."""

    n_rows: int
    row: np.ndarray
    feature: np.ndarray
    is_ngram: np.ndarray


@dataclass(frozen=True)
class WindowBatch:
    """Input row indices and word weights by (step, window), plus each window's text index."""

    rows: np.ndarray
    weight: np.ndarray
    text: np.ndarray

    @classmethod
    def covering(cls, rows: np.ndarray, word_counts: np.ndarray) -> WindowBatch:
        """Split texts into overlapping windows. Each word's weights sum to 1 across windows."""
        stride = WINDOW_SIZE - WINDOW_OVERLAP
        n_windows = np.maximum(-((WINDOW_OVERLAP - word_counts) // stride), 1)
        text_idx = np.repeat(np.arange(len(word_counts)), n_windows)
        window_idx = concat_ranges(np.zeros_like(n_windows), n_windows)
        position = window_idx * stride + np.arange(WINDOW_SIZE)[:, None]
        in_bounds = position < word_counts[text_idx]
        weight = in_bounds.astype(np.float32)
        weight[:WINDOW_OVERLAP, window_idx > 0] /= 2
        weight[stride:, window_idx < n_windows[text_idx] - 1] /= 2
        word_idx = np.where(
            in_bounds,
            position + (np.cumsum(word_counts) - word_counts)[text_idx],
            len(rows),
        )
        return cls(np.append(rows, 0)[word_idx], weight, text_idx)

    def __getitem__(self, index: slice) -> WindowBatch:
        return WindowBatch(self.rows[:, index], self.weight[:, index], self.text[index])


def init_weights(
    feature_scores: np.ndarray, width: int, hidden: int, seed: int
) -> Weights:
    """Initialize weights randomly, adding ``feature_scores`` to the first embedding dimension.

    The recurrent weight axes are gate (update, reset, candidate), direction, input and output.
    """
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.02, (len(feature_scores), width)),
        "input": rng.normal(0, (2 * width) ** -0.5, (3, 2, 2 * width, hidden)),
        "bias": np.zeros((3, 2, 1, hidden)),
        "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (3, 2, hidden, hidden)),
        "head": rng.normal(0, hidden**-0.5, (2, hidden, 2)),
    }
    weights["embedding"][:, 0] += feature_scores
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _sum_rows(values: np.ndarray, row_idx: np.ndarray, n_rows: int) -> np.ndarray:
    sums = [np.bincount(row_idx, column, n_rows) for column in values.T]
    return np.stack(sums, axis=1).astype(np.float32)


def embed_inputs(weights: Weights, inputs: EmbeddingInputs) -> np.ndarray:
    embeddings = weights["embedding"][inputs.feature]
    embedding_sums = _sum_rows(
        embeddings, 2 * inputs.row + inputs.is_ngram, 2 * inputs.n_rows
    )
    return np.tanh(embedding_sums.reshape(inputs.n_rows, -1))


def compute_attention(
    weights: Weights,
    vectors: np.ndarray,
    windows: WindowBatch,
    tape: list | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unnormalized attention weight and the logit at each step of each window.

    If ``tape`` is given, each step's activations are appended to it for backpropagation.
    """
    n_windows = len(windows.text)
    hidden = weights["head"].shape[1]
    projected = (vectors @ weights["input"] + weights["bias"]).reshape(3, -1, hidden)
    bidirectional_rows = np.stack(
        [windows.rows, windows.rows[::-1] + len(vectors)], axis=1
    )
    state = np.zeros((2, n_windows, hidden), np.float32)
    outputs = np.empty((WINDOW_SIZE, 2, n_windows, 2), np.float32)
    for step in range(WINDOW_SIZE):
        input_proj = projected.take(bidirectional_rows[step], axis=1)
        hidden_proj = state @ weights["recurrent"]
        update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        prev_state = state
        state = candidate + update * (state - candidate)
        np.matmul(state, weights["head"], out=outputs[step])
        if tape is not None:
            tape.append((prev_state, state, update, reset, candidate, hidden_proj[2]))
    combined = outputs[:, 0] + outputs[::-1, 1]
    return windows.weight * np.exp(combined[..., 0], dtype=np.float64), combined[..., 1]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def pooled_score(
    attention_sum: np.ndarray, weighted_logit_sum: np.ndarray
) -> np.ndarray:
    """Return the probability for a window or text, given the sums over its time steps."""
    return sigmoid(_PRIOR_LOGIT + weighted_logit_sum / (attention_sum + _PRIOR_MASS))


def compute_gradients(
    weights: Weights,
    inputs: EmbeddingInputs,
    windows: WindowBatch,
    bags: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, Weights]:
    """Return the score of each bag of texts and the gradients of the mean cross-entropy loss.

    Row b of ``bags`` is a mask of the texts pooled into one example with label ``labels[b]``.
    """
    vectors, tape = embed_inputs(weights, inputs), []
    attention, logits = compute_attention(weights, vectors, windows, tape)
    attention_sum = bags @ np.bincount(windows.text, attention.sum(axis=0))
    logit_sum = bags @ np.bincount(windows.text, (attention * logits).sum(axis=0))
    scores = pooled_score(attention_sum, logit_sum)

    d_logit_sum = (scores - labels) / len(labels) / (attention_sum + _PRIOR_MASS)
    d_attention_sum = -d_logit_sum * logit_sum / (attention_sum + _PRIOR_MASS)
    d_logit_sum = (d_logit_sum @ bags)[windows.text]
    d_attention_sum = (d_attention_sum @ bags)[windows.text]
    d_combined = np.stack(
        [attention * (d_logit_sum * logits + d_attention_sum), attention * d_logit_sum],
        axis=2,
    )
    d_outputs = np.stack([d_combined, d_combined[::-1]], axis=1).astype(np.float32)

    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    step_inputs = vectors[np.stack([windows.rows, windows.rows[::-1]], axis=1)]
    d_step_inputs = np.empty_like(step_inputs)
    transposed = {
        name: weights[name].mT.copy() for name in ("head", "input", "recurrent")
    }
    ones = np.ones((1, len(windows.text)), np.float32)
    d_state = np.zeros_like(tape[0][0])
    for step in reversed(range(WINDOW_SIZE)):
        prev_state, state, update, reset, candidate, hidden_proj = tape[step]
        gradients["head"] += state.mT @ d_outputs[step]
        d_state = d_state + d_outputs[step] @ transposed["head"]
        d_candidate = d_state * (1 - update)
        d_candidate_preact = d_candidate * (1 - candidate * candidate)
        d_hidden_proj = d_candidate_preact * reset
        d_update_preact = d_candidate * update * (prev_state - candidate)
        d_gates = np.stack(
            [
                d_update_preact,
                d_hidden_proj * hidden_proj * (1 - reset),
                d_candidate_preact,
            ]
        )
        gradients["input"] += step_inputs[step].mT @ d_gates
        gradients["bias"] += ones @ d_gates
        d_step_inputs[step] = (d_gates @ transposed["input"]).sum(axis=0)
        d_gates[2] = d_hidden_proj
        gradients["recurrent"] += prev_state.mT @ d_gates
        d_state = d_state * update + (d_gates @ transposed["recurrent"]).sum(axis=0)

    d_words = (d_step_inputs[:, 0] + d_step_inputs[::-1, 1]).reshape(
        windows.rows.size, -1
    )
    d_embedding_sums = _sum_rows(d_words, windows.rows.ravel(), inputs.n_rows) * (
        1 - vectors * vectors
    )
    d_embeddings = d_embedding_sums.reshape(2 * inputs.n_rows, -1)[
        2 * inputs.row + inputs.is_ngram
    ]
    gradients["embedding"] = _sum_rows(
        d_embeddings, inputs.feature, len(weights["embedding"])
    )
    return scores, gradients


class Adam:
    """Adam optimizer with global gradient norm clipping. Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *w.shape), np.float32) for name, w in weights.items()
        }

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        self._steps += 1
        norm = np.sqrt(
            sum(np.square(gradient).sum() for gradient in gradients.values())
        )
        for name, (first_moment, second_moment) in self._moments.items():
            gradient = gradients[name] / max(norm, 1)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= (
                learning_rates[name] * first_moment / (1 - 0.9**self._steps) / rms
            )
