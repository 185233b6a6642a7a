"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles that a document must contain in full. With
shingles ordered by ascending corpus frequency, the prefix that every match must share is just the
rarest shingle (Chaudhuri, Ganti and Kaushik, 2006). Only those prefixes are joined to the document
shingles. A candidate is kept if the window, aligned on the shared shingle, fits inside the
document; it is then verified word by word.

A benchmark whose measured size is small is broadcast as one block, and the documents are scanned
twice: once to count shingles and once to match. A larger one is joined as a table, and a third scan
joins the hits back on the text digest. Both strategies return the same rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.frames import (
    to_utf8_bytes,
    slice_by_bytes,
    private_name,
    concat_ranges,
    slice_by_weight,
    with_computed_columns,
)
from heliofeed.llm.joins import left_join_lookup
from heliofeed.llm.text import PUNCTUATION_TRANSLATION, split_words, hash_windows
from heliofeed.llm.window_join import SHINGLE_WORDS, find_window_hits

_CANDIDATE_CHUNK_SIZE = 200_000
_UNKNOWN_WORD_ID = 0
_MATCH_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
    block_bytes: int = 4 << 20,
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to every document.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A window is
    ``window`` consecutive words of an item, or all words of a shorter item. ``hit_words`` lists the
    zero-based positions of the words covered by any matching window. ``item_ids`` lists the
    distinct ids of the matching items, as sorted strings.

    Null or empty text has no words and matches nothing, on either side. An item with a null id
    contributes to ``hit_words`` but not to ``item_ids``. Duplicate items have no effect and
    duplicate documents are preserved. A benchmark larger than ``block_bytes`` is joined as a table,
    prefiltered by Bloom filters of at most ``filter_bytes``. Neither limit affects the result.
    """
    items = benchmark.select(
        F.col(item_id_column).cast("string").alias("id"),
        to_utf8_bytes(F.col(item_text_column)).alias("text"),
    ).distinct()
    if (items.agg(F.sum(F.length("text"))).first()[0] or 0) > block_bytes:
        return _find_contamination_by_join(
            docs, text_column, items, window, filter_bytes
        )

    index = _build_window_index(items.toArrow(), window)
    counts = _count_shingles(
        docs.select(to_utf8_bytes(F.col(text_column)).alias("text")), index
    )
    index_bc = docs.sparkSession.sparkContext.broadcast(
        index | _build_prefix_index(index, counts)
    )
    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return with_computed_columns(
        docs,
        F.col(text_column),
        lambda texts: _match_texts(texts, index_bc.value),
        schema,
    )


def _find_contamination_by_join(
    docs: DataFrame, text_column: str, items: DataFrame, window: int, filter_bytes: int
) -> DataFrame:
    text = to_utf8_bytes(F.col(text_column))
    digest = F.unhex(F.sha2(text, 256))
    texts_df = docs.select(text.alias("text"), digest.alias("digest"))
    hits_df = find_window_hits(texts_df, items, window, filter_bytes)

    def count_words(texts: pa.Array) -> list:
        return [np.diff(split_words(texts, PUNCTUATION_TRANSLATION)[1])]

    join_key, count_col, match_col = map(private_name, ("digest", "copies", "found"))
    counted_df = with_computed_columns(
        docs.withColumn(join_key, digest), text, count_words, "n_words long"
    )
    lookup_df = hits_df.select("digest", "copies", F.struct(*_MATCH_COLUMNS)).toDF(
        join_key, count_col, match_col
    )
    joined_df = left_join_lookup(
        counted_df.drop(*_MATCH_COLUMNS),
        lookup_df,
        join_key,
        count_col,
        F.spark_partition_id(),
    )
    match_exprs = {
        name: F.coalesce(F.col(match_col)[name], F.array()) for name in _MATCH_COLUMNS
    }
    return joined_df.withColumns(match_exprs).drop(join_key, match_col)


def _build_window_index(items: pa.Table, window: int) -> dict:
    """Index the items' distinct windows as rows of word ids, with their shingles and source items."""
    texts = pa.array(items["text"].to_pylist(), pa.large_binary())
    words, bounds = split_words(texts, PUNCTUATION_TRANSLATION)
    words = words.dictionary_encode()
    word_ids = np.concatenate(
        [words.indices.to_numpy() + 1, np.zeros(window, np.int32)]
    )
    item_lengths = np.diff(bounds)
    windows_per_item = np.where(
        item_lengths > 0, np.maximum(item_lengths - window + 1, 1), 0
    )
    item_indices = np.repeat(np.arange(len(item_lengths)), windows_per_item)
    all_windows = word_ids[
        concat_ranges(bounds[:-1], windows_per_item)[:, None] + np.arange(window)
    ]
    all_windows[np.arange(window) >= item_lengths[item_indices, None]] = (
        _UNKNOWN_WORD_ID
    )
    windows, window_ids = np.unique(all_windows, axis=0, return_inverse=True)

    lengths = np.count_nonzero(windows, axis=1)
    widths = np.minimum(lengths, SHINGLE_WORDS)
    hashes = np.zeros(windows.shape, np.uint64)
    padded_ids = np.append(windows.ravel(), [_UNKNOWN_WORD_ID] * SHINGLE_WORDS).astype(
        np.uint64
    )
    for width in np.unique(widths):
        width_hashes = hash_windows(padded_ids, width)[: windows.size].reshape(
            windows.shape
        )
        hashes[widths == width] = width_hashes[widths == width]
    is_shingle = np.arange(window) <= (lengths - widths)[:, None]
    return {
        "vocabulary": words.dictionary,
        "windows": windows,
        "lengths": lengths,
        "widths": np.unique(widths).tolist(),
        "shingles": np.unique(hashes[is_shingle]),
        "window_shingles": np.ma.masked_array(hashes, ~is_shingle),
        "owners": item_indices[np.argsort(window_ids.ravel(), kind="stable")],
        "owner_bounds": np.concatenate(
            [[0], np.cumsum(np.bincount(window_ids.ravel()))]
        ),
        "ids": items["id"].to_pylist(),
    }


def _count_shingles(texts_df: DataFrame, index: dict) -> np.ndarray:
    """Count the occurrences of each indexed shingle across the corpus."""
    shingle_index = {key: index[key] for key in ("vocabulary", "widths", "shingles")}
    index_bc = texts_df.sparkSession.sparkContext.broadcast(shingle_index)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_bc.value
        counts = np.zeros(len(index["shingles"]), np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                word_ids, _ = _encode_words(batch["text"][chunk], index)
                np.add.at(
                    counts,
                    _join_shingles(word_ids, index["widths"], index["shingles"])[1],
                    1,
                )
        seen = np.flatnonzero(counts)
        yield pa.record_batch([seen, counts[seen]], ["shingle", "n"])

    totals = (
        texts_df.mapInArrow(count_partition, "shingle long, n long")
        .groupBy("shingle")
        .sum("n")
        .toArrow()
    )
    index_bc.unpersist()
    counts = np.zeros(len(index["shingles"]), np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _build_prefix_index(index: dict, counts: np.ndarray) -> dict:
    """Build posting lists of windows keyed by rarest shingle, with its offset in each window."""
    shingles = index["window_shingles"]
    frequencies = np.full(shingles.shape, np.iinfo(np.int64).max)
    frequencies[~shingles.mask] = counts[
        np.searchsorted(index["shingles"], shingles.compressed())
    ]
    offsets = frequencies.argmin(axis=1)
    rarest_shingles = shingles.data[np.arange(len(offsets)), offsets]
    prefixes, posting_sizes = np.unique(rarest_shingles, return_counts=True)
    return {
        "prefixes": prefixes,
        "postings": np.argsort(rarest_shingles, kind="stable"),
        "posting_bounds": np.concatenate([[0], np.cumsum(posting_sizes)]),
        "offsets": offsets,
    }


def _encode_words(texts: pa.Array, index: dict) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = split_words(texts, PUNCTUATION_TRANSLATION)
    vocab_indices = pc.index_in(words, value_set=index["vocabulary"]).fill_null(
        _UNKNOWN_WORD_ID - 1
    )
    return (vocab_indices.to_numpy() + 1).astype(np.uint32), bounds


def _join_shingles(
    word_ids: np.ndarray, widths: list[int], sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position of each matching shingle and its index in ``sorted_keys``."""
    positions = [np.zeros(0, np.int64)]
    matches = [np.zeros(0, np.int64)]
    low_bits_mask = np.uint64((1 << 22) - 1)
    prefilter = np.zeros(int(low_bits_mask) + 1, bool)
    prefilter[sorted_keys & low_bits_mask] = True
    for width in widths:
        hashes = hash_windows(word_ids, width)
        candidates = np.flatnonzero(prefilter[hashes & low_bits_mask])
        key_indices = np.searchsorted(sorted_keys, hashes[candidates]) % len(
            sorted_keys
        )
        is_match = sorted_keys[key_indices] == hashes[candidates]
        positions.append(candidates[is_match])
        matches.append(key_indices[is_match])
    return np.concatenate(positions), np.concatenate(matches)


def _iter_window_matches(
    word_ids: np.ndarray, bounds: np.ndarray, index: dict
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document index, start position and window id of each match, in bounded chunks."""
    positions, prefixes = _join_shingles(word_ids, index["widths"], index["prefixes"])
    first_posting = index["posting_bounds"][prefixes]
    fan_out = index["posting_bounds"][prefixes + 1] - first_posting
    for chunk in slice_by_weight(fan_out, _CANDIDATE_CHUNK_SIZE):
        window_ids = index["postings"][
            concat_ranges(first_posting[chunk], fan_out[chunk])
        ]
        prefix_positions = np.repeat(positions[chunk], fan_out[chunk])
        doc_indices = np.searchsorted(bounds, prefix_positions, "right") - 1
        starts = prefix_positions - index["offsets"][window_ids]
        in_bounds = (starts >= bounds[doc_indices]) & (
            starts + index["lengths"][window_ids] <= bounds[doc_indices + 1]
        )
        doc_indices = doc_indices[in_bounds]
        starts = starts[in_bounds]
        window_ids = window_ids[in_bounds]
        expected = index["windows"][window_ids]
        actual = word_ids.take(
            starts[:, None] + np.arange(expected.shape[1]), mode="clip"
        )
        is_match = ((actual == expected) | (expected == _UNKNOWN_WORD_ID)).all(axis=1)
        yield doc_indices[is_match], starts[is_match], window_ids[is_match]


def _match_texts(texts: pa.Array, index: dict) -> list:
    word_ids, bounds = _encode_words(texts, index)
    is_hit = np.zeros(len(word_ids), bool)
    item_ids = [set() for _ in range(len(texts))]
    for doc_indices, starts, window_ids in _iter_window_matches(
        word_ids, bounds, index
    ):
        is_hit[concat_ranges(starts, index["lengths"][window_ids])] = True
        for doc_index, window_id in set(zip(doc_indices.tolist(), window_ids.tolist())):
            item_indices = index["owners"][
                slice(*index["owner_bounds"][window_id : window_id + 2])
            ]
            item_ids[doc_index].update(index["ids"][i] for i in item_indices)
    hits = np.flatnonzero(is_hit)
    hit_bounds = np.searchsorted(hits, bounds)
    positions = hits - np.repeat(bounds[:-1], np.diff(hit_bounds))
    hit_words = pa.ListArray.from_arrays(
        hit_bounds.astype(np.int32), positions.astype(np.int32)
    )
    return [np.diff(bounds), hit_words, [sorted(ids - {None}) for ids in item_ids]]
