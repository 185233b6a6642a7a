"""Vectorized executor-side helpers for extracting words and character n-grams from text batches."""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash

SPACE = 32
NO_GRAM = 0
CHUNK_CHARS = 1 << 18


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    lowercased = bytes(range(256)).lower()
    return bytes(SPACE if byte in separators else byte for byte in lowercased)


WHITESPACE_TRANSLATION = build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, normalized with a table from :func:`build_translation_table`.

    Returns a flat array of words and the offsets that delimit each text's words.
    """
    data, text_offsets = flatten_bytes(texts)
    normalized = data.tobytes().translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != SPACE
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return to_binary_array(
        normalized.translate(None, b" "), word_offsets
    ), np.searchsorted(starts, text_offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash for each word, hashing each distinct word only once."""
    words = words.dictionary_encode()
    distinct_hashes = map(
        xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(distinct_hashes, np.uint64, len(words.dictionary))[
        words.indices.to_numpy()
    ]


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of unsigned values, indexed by window start."""
    n_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(n_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes += values[offset : offset + n_windows]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def iter_ngram_chunks(
    texts: pa.Array,
    orders: Sequence[int],
    hash_bits: int,
    chunk_size: int = CHUNK_CHARS,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the hashed character n-grams of all texts in chunks of ``chunk_size`` start positions.

    Each chunk is a tuple of its first text's index, a hash matrix with one row per n-gram order,
    and the column offsets that delimit its texts. A text may span chunks, so the array sizes do not
    depend on text length.

    Texts are lowercased and padded with a space on each side. Characters other than letters and
    combining marks are treated as spaces. Hashes are less than ``2 ** hash_bits``; positions where
    no n-gram starts hold ``NO_GRAM``.
    """
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    offsets = np.cumsum([0, *map(len, padded)])
    concatenated = "".join([*padded, " " * max(orders)])
    total_chars = offsets[-1]
    for start in range(0, total_chars, chunk_size):
        size = min(chunk_size, total_chars - start)
        code_points = _to_letter_code_points(
            concatenated[start : start + size + max(orders)]
        )
        first_index = np.searchsorted(offsets, start, "right") - 1
        chunk_offsets = (
            offsets[first_index : np.searchsorted(offsets, start + size) + 1] - start
        )
        grams = np.empty((len(orders), size), np.uint32)
        hashes = np.zeros(size, np.uint32)
        for order in range(1, max(orders) + 1):
            hashes += code_points[order - 1 : order - 1 + size]
            hashes *= np.uint32(0x9E3779B1)
            if order in orders:
                row = np.right_shift(
                    hashes, 32 - hash_bits, out=grams[orders.index(order)]
                )
                invalid_starts = (chunk_offsets[1:, None] - np.arange(1, order)).ravel()
                row[invalid_starts[(invalid_starts >= 0) & (invalid_starts < size)]] = (
                    NO_GRAM
                )
        yield int(first_index), grams, chunk_offsets.clip(0, size)


def iter_ngram_counts(
    texts: pa.Array,
    orders: Sequence[int],
    hash_bits: int,
    chunk_size: int = CHUNK_CHARS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted distinct n-gram hashes and their counts for each text."""
    partial_counts = (
        (first_index + i, np.unique(grams[:, start:stop], return_counts=True))
        for first_index, grams, offsets in iter_ngram_chunks(
            texts, orders, hash_bits, chunk_size
        )
        for i, (start, stop) in enumerate(pairwise(offsets))
    )
    for _, text_partials in groupby(partial_counts, itemgetter(0)):
        grams, counts = reduce(_added, map(itemgetter(1), text_partials))
        yield grams[grams != NO_GRAM], counts[grams != NO_GRAM]


def _added(*tallies: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = map(np.concatenate, zip(*tallies))
    distinct_grams, inverse = np.unique(grams, return_inverse=True)
    return distinct_grams, np.bincount(inverse, counts).astype(np.int64)


def _to_letter_code_points(text: str) -> np.ndarray:
    """Convert text to code points, replacing all but letters and combining marks with spaces."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    counts = np.bincount(code_points)
    letters = [
        code
        for code in np.flatnonzero(counts)
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    lookup_table = np.full(len(counts), SPACE, np.uint32)
    lookup_table[letters] = letters
    return lookup_table.take(code_points)
