"""Hash-based sampling for random forests, deterministic across tasks and reruns."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b
from math import isqrt

import numpy as np
import pyarrow as pa

# The multipliers of MurmurHash3's 64-bit finaliser.
_MULTIPLIERS = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def derive_group_seed(group: pa.Table, key: Sequence[str], seed: int) -> int:
    """Derive a per-group seed from the base seed and the values of the `key` columns."""
    hash_input = repr([seed, *(group[column][0].as_py() for column in key)])
    return int.from_bytes(blake2b(hash_input.encode(), digest_size=8).digest())


def hash_with_seeds(seeds: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each pair of seed and integer value."""
    hashes = values.astype(np.uint64) * _MULTIPLIERS[1] + np.asarray(seeds, np.uint64)
    for multiplier in _MULTIPLIERS:
        hashes = (hashes ^ hashes >> 33) * multiplier
    return hashes ^ hashes >> 33


def sample_with_replacement(seed: int, n_rows: int, n_samples: int) -> np.ndarray:
    """Sample indices in `range(n_rows)` uniformly, with replacement."""
    return (hash_with_seeds(seed, np.arange(n_samples)) % n_rows).astype(np.int64)


def sample_feature_subsets(seeds: np.ndarray, n_features: int) -> np.ndarray:
    """Return a mask of ceil(sqrt(n_features)) features per seed, sampled by Floyd's algorithm."""
    mask = np.zeros((len(seeds), n_features), bool)
    seed_idx = np.arange(len(seeds))
    max_indices = np.arange(n_features)[-(isqrt(max(n_features - 1, 0)) + 1) :]
    draws = hash_with_seeds(seeds, max_indices[:, None]) % (
        max_indices[:, None] + 1
    ).astype(np.uint64)
    for max_idx, draw in zip(max_indices, draws.astype(np.int64)):
        mask[seed_idx, np.where(mask[seed_idx, draw], max_idx, draw)] = True
    return mask
