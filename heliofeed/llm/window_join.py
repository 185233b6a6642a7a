"""Prefix-filtered join of benchmark windows to texts, for benchmarks too large to broadcast.

Windows, shingle counts and prefix postings are all DataFrames. The texts are scanned twice,
regardless of benchmark size: once to count the benchmark's shingles, and once to emit a candidate
with surrounding context for each shingle that may be a window's prefix. Bloom filters drop the
other shingles before the shuffles.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.bloom import might_contain, shared_filter
from heliofeed.llm.frames import slice_by_bytes, concat_ranges, store
from heliofeed.llm.joins import salted_join
from heliofeed.llm.text import (
    PUNCTUATION_TRANSLATION,
    split_words,
    hash_windows,
    hash_words,
)

SHINGLE_WORDS = 3
_CANDIDATE_CHUNK_SIZE = 50_000


def find_window_hits(
    texts: DataFrame, items: DataFrame, window: int, filter_bytes: int
) -> DataFrame:
    """Materialize ``hit_words``, ``item_ids`` and ``copies`` for each ``digest`` with a match.

    ``texts`` has a binary ``text`` and its ``digest``. ``items`` has a binary ``text`` and an ``id``.
    """
    windows = _build_windows(items, window)
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    widths = [row[0] for row in windows.select(width).distinct().collect()]
    members = windows.selectExpr("number", "posexplode(shingles) AS (lead, shingle)")
    with shared_filter(members, "shingle", filter_bytes) as bloom_filter:
        postings = _build_postings(
            windows, members, _count_shingles(texts, widths, bloom_filter)
        )
    with shared_filter(postings, "shingle", filter_bytes) as bloom_filter:
        return _verify_candidates(
            _generate_candidates(texts, widths, bloom_filter, window), postings
        )


def _build_windows(items: DataFrame, window: int) -> DataFrame:
    """Return the distinct windows with their ``number``, ``words``, ``shingles`` and item ``ids``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, bounds in _tokenize_batches(batches):
            hashes = hash_words(words)
            word_counts = np.diff(bounds)
            lengths = np.minimum(word_counts, window)
            for length in np.unique(lengths[lengths > 0]).tolist():
                row_ids = np.flatnonzero(lengths == length)
                n_windows = word_counts[row_ids] - length + 1
                starts = concat_ranges(bounds[row_ids], n_windows)
                width = min(length, SHINGLE_WORDS)
                shingles = pa.array(hash_windows(hashes, width).view(np.int64))
                yield pa.record_batch(
                    {
                        "words": _slice_to_lists(words, starts, starts + length),
                        "shingles": _slice_to_lists(
                            shingles, starts, starts + length - width + 1
                        ),
                        "id": batch["id"].take(np.repeat(row_ids, n_windows)),
                    }
                )

    return store(
        items.mapInArrow(
            extract_windows, "words array<binary>, shingles array<long>, id string"
        )
        .groupBy("words", "shingles")
        .agg(F.collect_set("id").alias("ids"))
        .withColumn("number", F.monotonically_increasing_id())
    )


def _count_shingles(
    texts: DataFrame, widths: Sequence[int], bloom_filter: Broadcast
) -> DataFrame:
    """Return partial counts, per slice of texts, of each ``shingle`` passing the Bloom filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _ in _tokenize_batches(batches):
            for _, shingles in _filter_shingles(words, widths, bloom_filter.value):
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)), ["shingle", "n"]
                )

    return texts.select("text").mapInArrow(count_partition, "shingle long, n long")


def _build_postings(
    windows: DataFrame, members: DataFrame, counts: DataFrame
) -> DataFrame:
    """Index each window by its rarest ``shingle``, with word offset ``lead`` and frequency ``n``.

    A window with a shingle that appears in no text cannot match, so it is dropped.
    """
    frequencies = store(
        counts.selectExpr("shingle", "n", "0L AS n_windows")
        .union(members.selectExpr("shingle", "0L", "1L"))
        .groupBy("shingle")
        .agg(*(F.sum(name).alias(name) for name in ("n", "n_windows")))
        .filter("n_windows > 0")
    )
    return store(
        salted_join(members, frequencies, "shingle", "n_windows", "number")
        .groupBy("number")
        .agg(F.min(F.struct("n", "shingle", "lead")).alias("prefix"))
        .filter("prefix.n > 0")
        .join(windows, "number")
        .select("prefix.*", "words", "ids")
    )


def _generate_candidates(
    texts: DataFrame, widths: Sequence[int], bloom_filter: Broadcast, window: int
) -> DataFrame:
    """Return each ``shingle`` passing the Bloom filter, with its ``position`` and ``context``.

    ``before`` is the number of context words preceding the shingle. Candidates from duplicate
    texts are collapsed into one row and counted in ``copies``.
    """

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words, bounds in _tokenize_batches(batches):
            for positions, shingles in _filter_shingles(
                words, widths, bloom_filter.value
            ):
                row_ids = np.searchsorted(bounds, positions, "right") - 1
                starts = np.maximum(positions - window + 1, bounds[row_ids])
                yield pa.record_batch(
                    {
                        "digest": batch["digest"].take(row_ids),
                        "shingle": shingles,
                        "position": (positions - bounds[row_ids]).astype(np.int32),
                        "before": (positions - starts).astype(np.int32),
                        "context": _slice_to_lists(
                            words,
                            starts,
                            np.minimum(positions + window, bounds[row_ids + 1]),
                        ),
                    }
                )

    schema = (
        "digest binary, shingle long, position int, before int, context array<binary>"
    )
    candidates = texts.mapInArrow(extract_candidates, schema)
    return candidates.groupBy(*candidates.columns).agg(F.count("*").alias("copies"))


def _verify_candidates(offers: DataFrame, postings: DataFrame) -> DataFrame:
    """Join candidates to postings, keep exact window matches, and aggregate the hits per text."""
    hit_words_sql = "flatten(transform(collect_set(span), span -> sequence(span.start, span.stop - 1)))"
    return store(
        salted_join(offers, postings, "shingle", "n", F.struct("digest", "position"))
        .filter("lead <= before AND before - lead + size(words) <= size(context)")
        .filter("slice(context, greatest(before - lead, 0) + 1, size(words)) = words")
        .selectExpr(
            *("digest", "copies", "explode_outer(ids) AS id"),
            "struct(position - lead AS start, position - lead + size(words) AS stop) AS span",
        )
        .groupBy("digest")
        .agg(
            F.sort_array(F.array_distinct(F.expr(hit_words_sql))).alias("hit_words"),
            F.sort_array(F.collect_set("id")).alias("item_ids"),
            F.max("copies").alias("copies"),
        )
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield size-bounded batch slices, each with its flattened words and per-text offsets."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            words, bounds = split_words(
                batch["text"][row_slice], PUNCTUATION_TRANSLATION
            )
            yield batch[row_slice], words.cast(pa.binary()), bounds


def _filter_shingles(
    words: pa.Array, widths: Sequence[int], bloom_filter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions and signed hashes of shingles passing the Bloom filter, in bounded chunks."""
    hashes = hash_words(words)
    for width in widths:
        shingles = hash_windows(hashes, width)
        hits = np.flatnonzero(might_contain(bloom_filter, shingles))
        for start in range(0, len(hits), _CANDIDATE_CHUNK_SIZE):
            positions = hits[start : start + _CANDIDATE_CHUNK_SIZE]
            yield positions, shingles[positions].view(np.int64)


def _slice_to_lists(
    values: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values.take(concat_ranges(starts, stops - starts))
    )
