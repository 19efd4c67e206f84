"""A keyed pseudorandom permutation of 0 to n - 1 that needs no lookup table or sort.

A Feistel network permutes all integers of a given even bit width. Cycle-walking, which reapplies it
until the result is below n, restricts the permutation to the integers below n (Black and Rogaway,
"Ciphers with arbitrary finite domains", 2002). This takes fewer than four iterations on average.
"""

from dataclasses import dataclass
from hashlib import shake_128

import numpy as np

from hazelake.llm.hashing import hash_uint64

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A deterministic permutation of ``size`` items, seeded by ``key``."""

    size: int
    key: str

    def slots(self, indexes: np.ndarray) -> np.ndarray:
        """Map original indexes to their permuted positions."""
        return self._walk(indexes, self._subkeys())

    def indexes(self, slots: np.ndarray) -> np.ndarray:
        """Map permuted positions back to original indexes; the inverse of :meth:`slots`."""
        return self._walk(slots, self._subkeys()[::-1])

    def _subkeys(self) -> list[int]:
        return np.frombuffer(
            shake_128(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        ).tolist()

    def _walk(self, values: np.ndarray, subkeys: list[int]) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        half_bits = max((self.size - 1).bit_length() + 1, 2) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ (hash_uint64(right, subkey) & mask)
            # Undo the final swap so the same network with reversed subkeys computes the inverse.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
