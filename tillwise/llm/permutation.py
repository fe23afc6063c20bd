"""A keyed pseudorandom permutation of ``range(size)`` that maps each index independently."""

import hashlib
from collections.abc import Callable

import numpy as np

from tillwise.llm.arrays import mix64

_ROUNDS = 8


class FeistelPermutation:
    """A balanced Feistel network with cycle-walking (Black and Rogaway, 2002).

    The network's domain size is a power of four below ``4 * size``. It is reapplied to out-of-range
    results until they fall in range, which keeps the mapping bijective.
    """

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys)
        )

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys[::-1])
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & half_mask
        for round_key in round_keys:
            left, right = right, left ^ mix64(right + round_key) & half_mask
        return right << self._half_bits | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
