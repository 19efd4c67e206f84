"""Keyed hashing for integer arrays."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def hash_uint64(values: np.ndarray, key: int) -> np.ndarray:
    """Hash unsigned 64-bit integers. The hash is collision-free for a fixed key."""
    mixed = values + np.uint64((key + 1) * _INCREMENT % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(_FIRST)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(_SECOND)
    return mixed ^ (mixed >> np.uint64(31))
