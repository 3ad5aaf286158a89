"""Helpers for flat weight vectors, and the Adam optimizer (Kingma and Ba, 2015)."""

import math
from collections.abc import Mapping

import numpy as np

from tillwork.llm.arrays import lengths_to_offsets

Shapes = Mapping[str, tuple[int, ...]]


def zero_weights(shapes: Shapes) -> np.ndarray:
    return np.zeros(sum(map(math.prod, shapes.values())), np.float32)


def named_views(vector: np.ndarray, shapes: Shapes) -> dict[str, np.ndarray]:
    """Split a flat vector into named views with the given shapes."""
    parts = np.split(
        vector,
        lengths_to_offsets([math.prod(shape) for shape in shapes.values()])[1:-1],
    )
    return {
        name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)
    }


def sum_rows_by(group_ids: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
    """Sum ``rows`` by group id, overwriting ``out`` with one row per group."""
    flat_indices = (
        np.arange(out.size).reshape(out.shape).take(group_ids.ravel(), axis=0)
    )
    out.fill(0)
    np.add.at(out.reshape(-1), flat_indices.reshape(-1), rows.reshape(-1))


class Adam:
    """Adam optimizer that updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        self._steps += 1
        # The epsilon keeps the moment estimates of unused weights out of the slow subnormal range.
        gradient = gradient + 1e-12
        self._mean *= 0.9
        self._mean += gradient
        self._square *= 0.99
        self._square += np.square(gradient, out=gradient)
        denominator = np.sqrt(self._square, out=gradient)
        denominator += 1e-5
        update = np.divide(self._mean, denominator, out=gradient)
        update *= rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self._weights -= update
