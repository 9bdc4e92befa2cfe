"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho, Dietzfelbinger 2009)."""

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np

from skysieve.llm.texts import hash_all, mix64, run_bounds

_SEEDS_PER_TRY = 32


def build_displacements(keys: Sequence[bytes]) -> np.ndarray:
    """Build the displacement table that ``lookup_slots`` uses to map n distinct keys to 0..n - 1.

    Keys are hashed into n buckets, which are processed largest first. Each bucket gets the first
    seed that maps its keys to free slots without collisions. A single-key bucket stores a free
    slot directly, encoded as its bitwise complement.
    """
    hashes, n = hash_all(keys), len(keys)
    if len(set(hashes.tolist())) < n:
        raise ValueError("the keys, and their 64-bit hashes, must be distinct")
    hashes = hashes[np.argsort(hashes % n)]
    buckets = [hashes[start:end] for start, end in pairwise(run_bounds(hashes % n))]
    displacements = np.zeros(n, np.int64)
    occupied = np.zeros(n, bool)
    for bucket in sorted((b for b in buckets if len(b) > 1), key=len, reverse=True):
        for first_seed in count(0, _SEEDS_PER_TRY):
            seeds = np.arange(first_seed, first_seed + _SEEDS_PER_TRY)
            slots = np.sort(_hash_to_slots(bucket, seeds[:, None], n))
            collision_free = np.diff(slots).all(axis=1) & ~occupied[slots].any(axis=1)
            if collision_free.any():
                displacements[bucket[0] % n] = seeds[collision_free.argmax()]
                occupied[slots[collision_free.argmax()]] = True
                break
    singleton_buckets = [int(bucket[0] % n) for bucket in buckets if len(bucket) == 1]
    displacements[singleton_buckets] = ~np.flatnonzero(~occupied)
    return displacements


def lookup_slots(keys: Sequence[bytes], displacements: np.ndarray) -> np.ndarray:
    """Return each key's slot. Unknown keys also get a slot, so callers must check the stored key."""
    hashes, n = hash_all(keys), len(displacements)
    seeds = displacements[hashes % n]
    return np.where(seeds < 0, ~seeds, _hash_to_slots(hashes, seeds, n))


def _hash_to_slots(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    return (mix64(hashes + seeds.astype(np.uint64)) % n).astype(np.int64)
