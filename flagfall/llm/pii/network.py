"""A bidirectional LSTM with a linear-chain CRF on top (Huang, Xu and Yu, 2015), over fixed-length windows.

Arrays are laid out as (time, ..., feature, window), so that each step works on long contiguous rows. The gates
are hard sigmoids and the cell state is clipped: the network runs on every character of the corpus, and clipping
is much cheaper than ``tanh``.
"""

import numpy as np

from flagfall.llm.support.learning import Weights, to_float32


def init_weights(
    embeddings: np.ndarray, hidden_size: int, n_tags: int, rng: np.random.Generator
) -> Weights:
    """Initialise the network weights.

    ``embeddings`` is (feature, symbol). For each direction, ``gates`` maps [state, embedding, 1] to the four gates.
    """
    gates = rng.normal(0, 0.08, (2, 4 * hidden_size, hidden_size + len(embeddings) + 1))
    gates[:, :, -1] = np.repeat([0.5, 0.7, 0.7, 0.5], hidden_size)
    return to_float32(
        {
            "embeddings": embeddings,
            "gates": gates,
            "output": rng.normal(0, 0.5, (2, n_tags, hidden_size)),
            "bias": np.zeros((n_tags, 1)),
            "transitions": 3 * (np.eye(n_tags) - 1),
        }
    )


def compute_emissions(
    weights: Weights, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute (time, tag, window) emission scores, relative to tag 0, from (time, window) symbols.

    Both directions run in the same loop. Training passes a ``cache`` to record each step's activations.
    """
    output_weights = weights["output"] - weights["output"][:, :1]
    (_, n_tags, hidden_size), (n_steps, n_windows) = output_weights.shape, symbols.shape
    scores = np.full((n_steps, n_tags, n_windows), weights["bias"] - weights["bias"][0])
    embedded = weights["embeddings"].take(symbols, axis=1)
    inputs = np.zeros((2, weights["gates"].shape[2], n_windows), output_weights.dtype)
    inputs[:, -1] = 1
    gates = np.empty((2, 4 * hidden_size, n_windows), output_weights.dtype)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    state = inputs[:, :hidden_size]
    cell = np.zeros_like(input_gate)
    for step in range(n_steps):
        inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
            embedded[:, step],
            embedded[:, -1 - step],
        )
        np.matmul(weights["gates"], inputs, out=gates).clip(0, 1, out=gates)
        prev_cell = cell
        cell = (forget_gate * cell + input_gate * (2 * candidate - 1)).clip(-1, 1)
        if cache is not None:
            cache.append((inputs.copy(), gates.copy(), prev_cell, cell))
        forward, backward = output_weights @ np.multiply(output_gate, cell, out=state)
        scores[step] += forward
        scores[-1 - step] += backward
    return scores


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode :func:`compute_emissions` scores into (time, window) tags, assuming tag 0 before and after each window."""
    transition_scores = transitions - transitions[0, 0]
    best_scores = scores.copy()
    best_scores[0] += transition_scores[0, :, None]
    for step in range(1, len(best_scores)):
        best_scores[step] += (
            best_scores[step - 1][:, None] + transition_scores[:, :, None]
        ).max(0)

    # A path that stays in tag 0 scores zero, so only windows with a positive final score need backtracking.
    tagged_windows = np.flatnonzero(
        (best_scores[-1] + transition_scores[:, :1]).max(0) > 0
    )
    tags = np.zeros((len(best_scores), best_scores.shape[2]), np.uint8)
    next_tags = np.zeros(len(tagged_windows), np.intp)
    for step in reversed(range(len(best_scores))):
        tags[step, tagged_windows] = next_tags = (
            best_scores[step][:, tagged_windows] + transition_scores[:, next_tags]
        ).argmax(0)
    return tags


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean negative log-likelihood per window and its gradients, using backpropagation through time."""
    hidden_size = weights["output"].shape[2]
    cache = []
    loss, d_scores, d_transitions = _crf_loss(
        compute_emissions(weights, symbols, cache), weights["transitions"], tags
    )

    d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_states = weights["output"].mT @ d_outputs
    inputs, gates, prev_cells, cells = (
        np.stack(values) for values in zip(*cache, strict=True)
    )
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    # Local gradient of each gate, zero where saturated. The loop multiplies it by the upstream gradient.
    d_gates = np.concatenate(
        [2 * candidate - 1, prev_cells, cells, 2 * input_gate], axis=2
    ) * ((gates > 0) & (gates < 1))
    is_unclipped = np.abs(cells) < 1
    recurrent_weights = weights["gates"][:, :, :hidden_size].mT
    d_state = d_cell = np.zeros_like(cells[0])
    for step in reversed(range(len(symbols))):
        d_state = d_state + d_states[step]
        d_cell = (d_cell + d_state * output_gate[step]) * is_unclipped[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
        d_state = recurrent_weights @ d_gates[step]
        d_cell = d_cell * forget_gate[step]

    d_embedded = weights["gates"][:, :, hidden_size:-1].mT @ d_gates
    d_features = (d_embedded[:, 0] + d_embedded[::-1, 1]).swapaxes(0, 1)
    vocab_size = weights["embeddings"].shape[1]
    return loss, {
        "embeddings": np.stack(
            [
                np.bincount(symbols.ravel(), d_feature.ravel(), vocab_size)
                for d_feature in d_features
            ]
        ),
        "gates": (d_gates @ inputs.mT).sum(0),
        "output": (d_outputs @ (output_gate * cells).mT).sum(0),
        "bias": d_scores.sum((0, 2))[:, None],
        "transitions": d_transitions,
    }


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its score and transition gradients, using the scaled forward-backward algorithm."""
    max_scores = scores.max(1, keepdims=True)
    exp_scores = np.exp(scores - max_scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale = np.empty(max_scores.shape)
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scale[step] = forward[step].sum(0)
        forward[step] /= scale[step]
    exp_scores /= scale
    for step in reversed(range(1, len(scores))):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(0)
    loss = (
        (np.log(scale) + max_scores).sum()
        - (one_hot_tags * scores).sum()
        - (observed_transitions * transitions).sum()
    )
    n_windows = tags.shape[1]
    d_scores = ((forward * backward - one_hot_tags) / n_windows).astype(scores.dtype)
    return (
        float(loss) / n_windows,
        d_scores,
        (expected_transitions - observed_transitions) / n_windows,
    )
