"""Executor-side helpers for word shingle sets, MinHash signatures and set intersections."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from heliofeed.llm.text import (
    WHITESPACE_TRANSLATION,
    split_words,
    hash_windows,
    hash_words,
)

_COLUMN_CHUNK_SIZE = 2048


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words, offsets = split_words(texts, WHITESPACE_TRANSLATION)
    word_hashes = hash_words(words)
    shingles = hash_windows(word_hashes, shingle_size)
    shingle_sets = []
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        if stop - start >= shingle_size:
            shingle_sets.append(
                _sorted_unique(shingles[start : stop - shingle_size + 1])
            )
        else:
            shingle_sets.append(
                hash_windows(word_hashes[start:stop], max(stop - start, 1))
            )
    return shingle_sets


def compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a set's MinHash signature, using one odd multiplier per permutation.

    The multipliers are distinct, so each value also identifies its position in the signature and
    can be used directly as an inverted index key.
    """
    chunk_minima = [
        (multipliers[:, None] * shingles[start : start + _COLUMN_CHUNK_SIZE]).min(
            axis=1
        )
        for start in range(0, len(shingles), _COLUMN_CHUNK_SIZE)
    ]
    return (
        np.minimum.reduce(chunk_minima).view(np.int64)
        if chunk_minima
        else np.zeros(0, np.int64)
    )


def compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of intersection sizes between every left set and every right set."""
    counts = np.zeros((len(left), len(right)), np.int64)
    values = [np.concatenate(left), np.concatenate(right)]
    shared = np.intersect1d(
        _sorted_unique(values[0]), _sorted_unique(values[1]), assume_unique=True
    )
    if not len(shared):
        return counts
    sparse_indices = []
    for sets, side_values in zip((left, right), values):
        rows = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
        columns = np.searchsorted(shared, side_values) % len(shared)
        is_shared = shared[columns] == side_values
        sparse_indices.append((len(sets), rows[is_shared], columns[is_shared]))
    for start in range(0, len(shared), _COLUMN_CHUNK_SIZE):
        n_columns = min(_COLUMN_CHUNK_SIZE, len(shared) - start)
        incidence = [
            np.zeros((n_rows, n_columns), np.float32) for n_rows, _, _ in sparse_indices
        ]
        for matrix, (_, rows, columns) in zip(incidence, sparse_indices):
            in_chunk = (columns >= start) & (columns < start + n_columns)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence[0] @ incidence[1].T).astype(np.int64)
    return counts


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
