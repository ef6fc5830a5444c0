"""A bidirectional GRU classifier with attention pooling, plus backpropagation and an optimizer, in NumPy.

Each word's input concatenates its word embedding with its pooled character n-gram embeddings, so an unseen spelling of
a known insult gets a similar representation. Two GRU layers process each window forward and backward, and attention
pools their hidden states into a single logit. Within the GRU only the gates have a bias, so out-of-vocabulary words
leave the hidden state at zero and the network cannot classify a text by length alone.

Arrays are laid out as (position, direction, unit, window), so one matrix multiplication per position covers both
directions of all windows.
"""

import numpy as np
import pyarrow as pa

from starwake.llm.toxicity.inputs import PADDING, Lexicon, WindowedTexts

Weights = dict[str, np.ndarray]

_WINDOW_BATCH_SIZE = 256


def initialize_weights(
    lexicon: Lexicon, embedding_dim: int, units: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights, offsetting each embedding along a shared direction by its toxicity log odds."""

    def init_embeddings(features: pa.Table) -> np.ndarray:
        log_odds = features["log_odds"].to_numpy()
        return np.outer(log_odds, rng.normal(0, 0.15, embedding_dim)) + rng.normal(
            0, 0.01, (len(log_odds), embedding_dim)
        )

    weights = {
        "words": init_embeddings(lexicon.words),
        "grams": init_embeddings(lexicon.grams),
        "input": rng.normal(
            0, (2 * embedding_dim) ** -0.5, (2, 3 * units, 2 * embedding_dim)
        ),
        "state": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "gate_bias": np.zeros((2, 2 * units, 1)),
        "heads": rng.normal(0, 0.1, (2, 2 * units)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def window_logits(weights: Weights, windowed: WindowedTexts) -> np.ndarray:
    """Compute the logit of every window."""
    embeddings = _embed(weights, windowed, np.arange(len(windowed.word_rows)))
    logits = np.empty(len(windowed), np.float32)
    for start in range(0, len(windowed), _WINDOW_BATCH_SIZE):
        batch = slice(start, start + _WINDOW_BATCH_SIZE)
        windows = windowed.windows(batch)
        logits[batch] = _attention_pool(
            weights, _rnn_forward(weights, embeddings[windows]), windows != PADDING
        )[0]
    return logits


def loss_and_gradients(
    weights: Weights,
    windowed: WindowedTexts,
    windows: np.ndarray,
    labels: np.ndarray,
    dropout: np.ndarray | float = 1.0,
) -> tuple[float, Weights]:
    """Compute the mean cross-entropy loss and gradients for a batch of windows. ``dropout`` scales the inputs."""
    mask = windows != PADDING
    word_ids, inverse = np.unique(windows[mask], return_inverse=True)
    word_indices = np.full(windows.shape, PADDING)
    word_indices[mask] = inverse
    inputs = _embed(weights, windowed, word_ids)[word_indices] * dropout
    cache: list[tuple] = []
    states = _rnn_forward(weights, inputs, cache)
    logits, attention, token_logits = _attention_pool(weights, states, mask)

    d_logits = (_sigmoid(logits) - labels) / len(labels)
    d_token_logits = attention * d_logits
    d_heads = np.stack(
        [
            d_token_logits * (token_logits - (attention * token_logits).sum(axis=0)),
            d_token_logits,
        ],
        axis=1,
    )
    gradients, d_inputs = _rnn_backward(
        weights, inputs, cache, weights["heads"].T @ d_heads
    )
    gradients["heads"] = (d_heads @ states.swapaxes(1, 2)).sum(axis=0)
    gradients["bias"] = d_logits.sum(keepdims=True)
    d_embeddings = _sum_by_group(inverse, (d_inputs * dropout)[mask], len(word_ids))
    loss = (np.logaddexp(0, logits) - labels * logits).mean()
    return loss, gradients | _embed_backward(weights, windowed, word_ids, d_embeddings)


class Adam:
    """Adam optimizer with decoupled weight decay (AdamW). Updates the given weights in place."""

    def __init__(
        self, weights: Weights, learning_rates: dict[str, float], decay: float
    ):
        self._weights = weights
        self._rates = learning_rates
        self._decay = decay
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, scale: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            m_hat = self._means[name] / (1 - 0.9**self._steps)
            v_hat = self._squares[name] / (1 - 0.99**self._steps)
            update = m_hat / (np.sqrt(v_hat) + 1e-6) + self._decay * self._weights[name]
            self._weights[name] -= scale * self._rates[name] * update


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, num_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, num_groups) for column in rows.T],
        axis=1,
        dtype=rows.dtype,
    )


def _embed(
    weights: Weights, windowed: WindowedTexts, word_ids: np.ndarray
) -> np.ndarray:
    """Return one embedding per word plus a final zero row for ``PADDING``. Out-of-vocabulary features contribute 0."""
    embedding_dim = weights["words"].shape[1]
    embeddings = np.zeros(
        (len(word_ids) + 1, 2 * embedding_dim), weights["words"].dtype
    )
    rows = windowed.word_rows[word_ids]
    embeddings[np.flatnonzero(rows >= 0), :embedding_dim] = weights["words"][
        rows[rows >= 0]
    ]
    word_indices, rows, pooling_weights = windowed.grams_of(word_ids)
    word_indices, starts = np.unique(word_indices, return_index=True)
    embeddings[word_indices, embedding_dim:] = np.add.reduceat(
        weights["grams"][rows] * pooling_weights, starts
    )
    return embeddings


def _embed_backward(
    weights: Weights,
    windowed: WindowedTexts,
    word_ids: np.ndarray,
    d_embeddings: np.ndarray,
) -> Weights:
    d_words, d_grams = np.hsplit(d_embeddings, 2)
    word_rows = windowed.word_rows[word_ids]
    word_indices, gram_rows, pooling_weights = windowed.grams_of(word_ids)
    return {
        "words": _sum_by_group(
            word_rows[word_rows >= 0], d_words[word_rows >= 0], len(weights["words"])
        ),
        "grams": _sum_by_group(
            gram_rows, d_grams[word_indices] * pooling_weights, len(weights["grams"])
        ),
    }


def _rnn_forward(
    weights: Weights, inputs: np.ndarray, cache: list[tuple] | None = None
) -> np.ndarray:
    """Run the bidirectional GRU on (position, window, feature) inputs and return (position, unit, window) states."""
    seq_len, batch_size, _ = inputs.shape
    units = weights["state"].shape[2]
    states = np.empty((seq_len, 2, units, batch_size), inputs.dtype)
    state = np.zeros((2, units, batch_size), inputs.dtype)
    for step in range(seq_len):
        input_proj = weights["input"] @ inputs[[step, -1 - step]].swapaxes(1, 2)
        state_proj = weights["state"] @ state
        gates = _sigmoid(
            input_proj[:, : 2 * units]
            + state_proj[:, : 2 * units]
            + weights["gate_bias"]
        )
        update = gates[:, :units]
        reset = gates[:, units:]
        recurrent = state_proj[:, 2 * units :]
        candidate = np.tanh(input_proj[:, 2 * units :] + reset * recurrent)
        if cache is not None:
            cache.append((state, update, reset, recurrent, candidate))
        state = state + update * (candidate - state)
        states[step, 0], states[-1 - step, 1] = state
    return states.reshape(seq_len, 2 * units, batch_size)


def _rnn_backward(
    weights: Weights, inputs: np.ndarray, cache: list[tuple], d_states: np.ndarray
) -> tuple[Weights, np.ndarray]:
    gradients = {
        name: np.zeros_like(weights[name]) for name in ("input", "state", "gate_bias")
    }
    d_inputs = np.zeros_like(inputs)
    d_forward, d_backward = np.split(d_states, 2, axis=1)
    d_state = 0.0
    for step, (prev_state, update, reset, recurrent, candidate) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_state + np.stack([d_forward[step], d_backward[-1 - step]])
        d_candidate = d_state * update * (1 - candidate**2)
        d_gates = [
            d_state * (candidate - prev_state) * update * (1 - update),
            d_candidate * recurrent * reset * (1 - reset),
        ]
        d_input_proj = np.concatenate([*d_gates, d_candidate], axis=1)
        d_state_proj = np.concatenate([*d_gates, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ inputs[[step, -1 - step]]
        gradients["state"] += d_state_proj @ prev_state.swapaxes(1, 2)
        gradients["gate_bias"] += np.concatenate(d_gates, axis=1).sum(
            axis=2, keepdims=True
        )
        d_step_inputs = d_input_proj.swapaxes(1, 2) @ weights["input"]
        d_inputs[step] += d_step_inputs[0]
        d_inputs[-1 - step] += d_step_inputs[1]
        d_state = (
            d_state * (1 - update) + weights["state"].swapaxes(1, 2) @ d_state_proj
        )
    return gradients, d_inputs


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window logits, plus the attention weights and token logits, both shaped (position, window)."""
    scores, token_logits = (weights["heads"] @ states).swapaxes(0, 1)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (
        (attention * token_logits).sum(axis=0) + weights["bias"],
        attention,
        token_logits,
    )
