"""Pool window-level logits into a document-level score.

The maximum window logit is the baseline. An ambiguous word scores similarly in clean and toxic texts, but toxic texts
usually contain other evidence, so the next highest-scoring windows add a support term. Its weight is learned from the
labels, and it has little effect when the top window alone separates the classes.
"""

import numpy as np

from flagfall.llm.support.arrays import changes
from flagfall.llm.support.learning import Weights, optimize_adamw, sigmoid

TOP_K_WINDOWS = 4
# Shrinks the weights towards 0, which is equivalent to max pooling. The loss is summed over texts.
RIDGE_PENALTY = 0.2


def select_top_windows(
    scores: np.ndarray, doc_indices: np.ndarray, texts: int
) -> np.ndarray:
    """Return the indices of the top-scoring non-overlapping windows, with shape (rank, text) and padded with -1."""
    top_windows = np.full((TOP_K_WINDOWS, texts), -1)
    ranked = np.lexsort([-scores, doc_indices])
    for selected in top_windows:
        best = ranked[changes(doc_indices[ranked])]
        selected[doc_indices[best]] = best
        ranked = ranked[np.abs(ranked - selected[doc_indices[ranked]]) > 1]
    return top_windows


def select_top_logits(
    logits: np.ndarray, doc_indices: np.ndarray, texts: int
) -> np.ndarray:
    """Return the logits of the windows from :func:`select_top_windows`. Missing windows get -inf (probability 0)."""
    return np.append(logits, -np.inf)[select_top_windows(logits, doc_indices, texts)]


def predict_probabilities(
    pooling_weights: np.ndarray, top_logits: np.ndarray
) -> np.ndarray:
    """Return each text's toxicity probability. The support term never lowers it."""
    bias, support_weight = pooling_weights
    return sigmoid(
        top_logits[0] + bias + max(support_weight, 0) * _compute_support(top_logits)
    )


def fit_pooling(top_logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the bias and support weight by logistic regression."""
    weights = {"pooling": np.zeros(2)}
    inputs = np.stack([np.ones(len(labels)), _compute_support(top_logits)])

    def compute_gradients(_: int) -> Weights:
        errors = predict_probabilities(weights["pooling"], top_logits) - labels
        return {"pooling": inputs @ errors + RIDGE_PENALTY * weights["pooling"]}

    optimize_adamw(weights, compute_gradients, steps=300, rate=0.1)
    return weights["pooling"]


def _compute_support(top_logits: np.ndarray) -> np.ndarray:
    """Return the expected number of toxic windows among those selected, excluding the top one."""
    return sigmoid(top_logits[1:]).sum(0)
