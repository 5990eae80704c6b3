"""Gradient descent for the small NumPy models, whose weights are dictionaries of arrays."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

MAX_GRADIENT_NORM = 1.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(values: np.ndarray, axis: int) -> np.ndarray:
    exp_values = np.exp(values - values.max(axis, keepdims=True))
    return exp_values / exp_values.sum(axis, keepdims=True)


def to_float32(weights: Weights) -> Weights:
    return {name: values.astype(np.float32) for name, values in weights.items()}


def optimize_adamw(
    weights: Weights,
    gradient_fn: Callable[[int], Weights],
    steps: int,
    rate: float,
    decay: float = 0,
) -> None:
    """Update the weights in place with AdamW. The learning rate decays to zero over the second half of the steps."""
    moment1 = {name: np.zeros_like(values) for name, values in weights.items()}
    moment2 = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(steps):
        gradients = gradient_fn(step)
        norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients.values())
            ** 0.5
        )
        clip_factor = MAX_GRADIENT_NORM / max(norm, MAX_GRADIENT_NORM)
        lr = rate * min(1, 2 * (1 - step / steps))
        bias_correction = (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        for name, gradient in gradients.items():
            moment1[name] += 0.1 * (clip_factor * gradient - moment1[name])
            moment2[name] += 0.01 * (np.square(clip_factor * gradient) - moment2[name])
            weights[name] -= lr * (
                bias_correction * moment1[name] / (np.sqrt(moment2[name]) + 1e-5)
                + decay * weights[name]
            )
