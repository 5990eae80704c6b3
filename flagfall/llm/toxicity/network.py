"""A bidirectional GRU (Cho et al., 2014) with attention pooling that outputs one logit per window.

Arrays are laid out as (time, direction, feature, window), so that each step works on long contiguous rows.
"""

import numpy as np

from flagfall.llm.support.arrays import lengths_to_offsets
from flagfall.llm.support.learning import Weights, sigmoid, to_float32, softmax
from flagfall.llm.toxicity.inputs import BUCKET_BITS, Buckets

EMBEDDING_SIZE = 4
EVIDENCE_SIZE = 4
# Scale embeddings down to limit overfitting to the training windows: only consistent gradients move them.
EMBEDDING_SCALE = 0.05


def init_weights(hidden_size: int, rng: np.random.Generator) -> Weights:
    return to_float32(
        {
            "words": np.zeros((EMBEDDING_SIZE, 2**BUCKET_BITS)),
            "trigrams": np.zeros((EMBEDDING_SIZE, 2**BUCKET_BITS)),
            "input": rng.normal(
                0, 0.3, (2, 3 * hidden_size, 2 * EMBEDDING_SIZE + EVIDENCE_SIZE)
            ),
            "recurrent": rng.normal(0, 0.1, (2, 3 * hidden_size, hidden_size)),
            "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
            "attention": rng.normal(0, 0.1, 2 * hidden_size),
            "output": rng.normal(0, 0.1, 2 * hidden_size),
            "bias": np.zeros(1),
        }
    )


def embed(weights: Weights, buckets: Buckets) -> np.ndarray:
    """Concatenate each word's embedding with its mean trigram embedding, giving shape (feature, vocabulary)."""
    starts = lengths_to_offsets(buckets.trigram_counts)[:-1]
    char_embeddings = np.add.reduceat(
        weights["trigrams"].take(buckets.trigrams, axis=1), starts, axis=1
    )
    char_embeddings /= buckets.trigram_counts
    return EMBEDDING_SCALE * np.concatenate(
        [weights["words"].take(buckets.words, axis=1), char_embeddings]
    )


def compute_logits(
    weights: Weights, features: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return each window's toxicity logit from (feature, time, window) inputs. Padding is masked out of attention."""
    _, pooled = _apply_attention(
        weights,
        _concat_directions(_run_gru(weights, _stack_directions(features))),
        mask,
    )
    return weights["output"] @ pooled + weights["bias"]


def loss_and_gradients(
    weights: Weights,
    buckets: Buckets,
    word_ids: np.ndarray,
    mask: np.ndarray,
    evidence: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, Weights]:
    """Compute the mean cross-entropy loss over windows, and its gradients by backpropagation through time."""
    inputs = _stack_directions(
        np.concatenate([embed(weights, buckets).take(word_ids, axis=1), evidence])
    )
    cache = []
    directional_states = _run_gru(weights, inputs, cache)
    states = _concat_directions(directional_states)
    attention, pooled = _apply_attention(weights, states, mask)
    logit = weights["output"] @ pooled + weights["bias"]

    d_logit = ((sigmoid(logit) - labels) / len(labels)).astype(logit.dtype)
    d_pooled = weights["output"][:, None] * d_logit
    d_attn_scores = attention * ((states - pooled) * d_pooled).sum(1, keepdims=True)
    d_forward, d_backward = np.split(
        attention * d_pooled + weights["attention"][:, None] * d_attn_scores, 2, axis=1
    )
    d_input_proj, d_hidden_proj = _backprop_through_time(
        weights, np.stack([d_forward, d_backward[::-1]], axis=1), cache
    )

    d_inputs = weights["input"].mT @ d_input_proj
    d_embeddings = (
        EMBEDDING_SCALE
        * (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)[:-EVIDENCE_SIZE]
    )
    d_words, d_char_embeddings = np.split(
        _scatter_add(word_ids, d_embeddings, len(buckets.words)), 2
    )
    d_trigrams = np.repeat(
        d_char_embeddings / buckets.trigram_counts, buckets.trigram_counts, axis=1
    )
    return float(np.mean(np.logaddexp(0, logit) - labels * logit)), {
        "words": _scatter_add(buckets.words, d_words, 2**BUCKET_BITS),
        "trigrams": _scatter_add(buckets.trigrams, d_trigrams, 2**BUCKET_BITS),
        "input": (d_input_proj @ inputs.mT).sum(0),
        "recurrent": (d_hidden_proj @ directional_states[:-1].mT).sum(0),
        "gate_bias": d_input_proj.sum((0, 3))[:, :, None],
        "attention": (states * d_attn_scores).sum((0, 2)),
        "output": pooled @ d_logit,
        "bias": d_logit.sum(keepdims=True),
    }


def _stack_directions(features: np.ndarray) -> np.ndarray:
    time_major = features.swapaxes(0, 1)
    return np.stack([time_major, time_major[::-1]], axis=1)


def _concat_directions(directional_states: np.ndarray) -> np.ndarray:
    """Concatenate each word's forward and backward hidden states."""
    return np.concatenate(
        [directional_states[1:, 0], directional_states[:0:-1, 1]], axis=1
    )


def _run_gru(
    weights: Weights, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the initial hidden state followed by the state after each step."""
    hidden_size = weights["recurrent"].shape[2]
    states = np.zeros((len(inputs) + 1, 2, hidden_size, inputs.shape[3]), inputs.dtype)
    for step, state in enumerate(states[:-1]):
        input_proj = weights["input"] @ inputs[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        states[step + 1] = candidate + update * (state - candidate)
        if cache is not None:
            cache.append(
                (state, update, reset, candidate, hidden_proj[:, -hidden_size:])
            )
    return states


def _backprop_through_time(
    weights: Weights, d_states: np.ndarray, cache: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to each step's input and hidden-state projections."""
    d_input_proj, d_hidden_proj, d_state = [], [], 0
    for d_output, (state, update, reset, candidate, hidden_proj) in zip(
        d_states[::-1], cache[::-1], strict=True
    ):
        d_state = d_state + d_output
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_gates = [
            d_state * (state - candidate) * update * (1 - update),
            d_candidate * hidden_proj * reset * (1 - reset),
        ]
        d_input_proj.append(np.concatenate([*d_gates, d_candidate], axis=1))
        d_hidden_proj.append(np.concatenate([*d_gates, d_candidate * reset], axis=1))
        d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj[-1]
    return np.stack(d_input_proj[::-1]), np.stack(d_hidden_proj[::-1])


def _apply_attention(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    attention = softmax(np.where(mask, weights["attention"] @ states, -np.inf), axis=0)[
        :, None
    ]
    return attention, (attention * states).sum(0)


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack(
        [np.bincount(indices.ravel(), feature.ravel(), size) for feature in values]
    )
