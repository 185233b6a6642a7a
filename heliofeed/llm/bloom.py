"""A Bloom filter over well-distributed 64-bit keys, built with Spark and probed in tasks.

All bits of a key fall in one 64-bit word, so the filter is built by a single ``bit_or`` aggregate.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 2
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


@contextmanager
def shared_filter(rows: DataFrame, key: str, max_bytes: int) -> Iterator[Broadcast]:
    """Build and broadcast a Bloom filter over the ``key`` column, and unpersist it on exit.

    The filter is capped at ``max_bytes``. An undersized filter gives more false positives, but
    never false negatives.
    """
    n_words = max(min(rows.count() // _KEYS_PER_WORD, max_bytes // 8), 1)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_index = F.shiftrightunsigned(key, _WORD_SHIFT) % n_words
    word_masks = rows.groupBy(word_index).agg(F.expr(f"bit_or({mask_sql})")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    filter_bc = rows.sparkSession.sparkContext.broadcast(words.view(np.uint64))
    try:
        yield filter_bc
    finally:
        filter_bc.unpersist()


def might_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unsigned keys that may be in the filter."""
    masks = np.zeros(len(keys), np.uint64)
    for shift in _BIT_SHIFTS:
        masks |= np.uint64(1) << (keys >> shift & 63)
    return words[(keys >> _WORD_SHIFT) % len(words)] & masks == masks
