"""A minimal perfect hash of 128-bit digests, for use inside tasks.

See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017). Keys
are thrown into cells. Those that are alone in theirs take the next slots, and the others are thrown
again, with another seed, until none is left.
"""

import numpy as np
import pyarrow as pa

from heliofeed.llm.text import flatten_bytes

DIGEST_BYTES = 16
NOT_FOUND = -1


class PerfectHash:
    """Maps ``n`` distinct digests one to one onto the slots 0 to ``n - 1``."""

    def __init__(self, digests: pa.Array) -> None:
        keys = waiting = _split_digests(digests.unique())
        self._levels, placed = [], 0
        while len(waiting):
            cells = _hash_to_cells(waiting, len(self._levels), 2 * len(waiting))
            is_alone = np.bincount(cells, minlength=2 * len(waiting)) == 1
            self._levels.append(
                np.where(is_alone, placed + np.cumsum(is_alone) - 1, NOT_FOUND)
            )
            placed += int(is_alone.sum())
            waiting = waiting[~is_alone[cells]]
        self._keys = np.empty_like(keys)
        self._keys[self._probe(keys)] = keys

    def __len__(self) -> int:
        return len(self._keys)

    def slots(self, digests: pa.Array) -> np.ndarray:
        """Each digest's slot, or ``ABSENT``.

        A foreign digest can collide with a slot, so each is verified against the one stored there.
        """
        keys = _split_digests(digests)
        slots = self._probe(keys)
        landed = np.flatnonzero(slots != NOT_FOUND)
        slots[landed[(self._keys[slots[landed]] != keys[landed]).any(axis=1)]] = (
            NOT_FOUND
        )
        return slots

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), NOT_FOUND)
        waiting = np.arange(len(keys))
        for seed, level in enumerate(self._levels):
            slots[waiting] = level[_hash_to_cells(keys[waiting], seed, len(level))]
            waiting = waiting[slots[waiting] == NOT_FOUND]
        return slots


def _split_digests(digests: pa.Array) -> np.ndarray:
    return flatten_bytes(digests)[0].view(np.uint64).reshape(len(digests), 2)


def _hash_to_cells(keys: np.ndarray, seed: int, size: int) -> np.ndarray:
    mixed = np.full(len(keys), seed, np.uint64)
    for half in (*keys.T, 0):
        mixed += half
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(size)).astype(np.intp)
