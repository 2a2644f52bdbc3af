"""Hash-based pseudo-random numbers for NumPy code on executors, deterministic across reruns and task retries."""

from __future__ import annotations

import numpy as np


def hash64(*keys: np.ndarray | int) -> np.ndarray:
    """Compute a 64-bit hash of integer arrays, broadcast against each other, using the SplitMix64 constants."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = (state ^ np.asarray(key).astype(np.uint64)) + np.uint64(
            0x9E3779B97F4A7C15
        )
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state


def random_uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Return uniform values in [0, 1) determined by the keys."""
    return (hash64(*keys) >> 11) / 2.0**53


def random_vectors(seed: int, ids: np.ndarray, dim: int, std: float) -> np.ndarray:
    """Return one vector per id, drawn from a uniform distribution with mean 0 and standard deviation ``std``."""
    return (random_uniform(seed, ids[:, None], np.arange(dim)) - 0.5) * (std * 12**0.5)
