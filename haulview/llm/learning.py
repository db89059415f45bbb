"""Shared utilities for the small neural networks: flat weight vectors and the Adam optimizer."""

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

WeightLayout = Mapping[str, tuple[int, ...]]


def weight_count(layout: WeightLayout) -> int:
    """Return the length of the flat weight vector."""
    return sum(map(math.prod, layout.values()))


def unflatten_weights(weights: np.ndarray, layout: WeightLayout) -> SimpleNamespace:
    """Split a flat weight vector into named, reshaped views that share its memory."""
    parts = np.split(
        weights, np.cumsum([math.prod(shape) for shape in layout.values()])[:-1]
    )
    views = (
        part.reshape(shape) for part, shape in zip(parts, layout.values(), strict=True)
    )
    return SimpleNamespace(**dict(zip(layout, views, strict=True)))


class Adam:
    """Gradient descent with per-parameter adaptive learning rates (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step, updating the weights in place."""
        # The epsilon keeps the moment estimates of unused weights from decaying into subnormal
        # floats, which are slow.
        gradient = gradient + 1e-15
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)
