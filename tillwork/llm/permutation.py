"""A keyed permutation of ``range(size)`` that tasks can evaluate independently at any index."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillwork.llm.arrays import splitmix64_mix

NUM_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the next power of four, restricted to ``range(size)`` by cycle walking.

    The network is a bijection on fewer than ``4 * size`` values, so cycle walking takes fewer than
    four steps on average (Black and Rogaway, 2002). It is suitable for shuffling but is not
    cryptographically secure.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._layer_keys())

    def inverse(self, permuted_indices: np.ndarray) -> np.ndarray:
        return self._walk(permuted_indices, self._layer_keys()[::-1])

    def _layer_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.key).encode()).digest(8 * NUM_ROUNDS), "<u8"
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only 0 to {self.size - 1} are permuted.")
        permute = self._network(round_keys)
        values = permute(values)
        while len(out_of_range := np.flatnonzero(values >= self.size)):
            values[out_of_range] = permute(values[out_of_range])
        return values.astype(np.int64)

    def _network(self, round_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1

        def permute(values: np.ndarray) -> np.ndarray:
            left, right = values >> half_bits, values & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64_mix(right ^ round_key) & mask)
            return (right << half_bits) | left

        return permute
