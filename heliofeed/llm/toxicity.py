"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). Each feature is an n-gram's sublinear term
frequency (TF) times the log ratio of its frequency in toxic and clean texts. Logistic regression
fits the feature weights. Uninformative n-grams are dropped so that a clean text is not flagged
just for being long.

N-grams associated with clean text still accumulate and could mask a short toxic passage. Each text
is therefore scored both whole and in overlapping windows of several sizes that cover all of it,
and the maximum score is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.frames import (
    to_utf8_bytes,
    slice_by_bytes,
    release_memory,
    with_computed_columns,
)
from heliofeed.llm.logistic import SparseMatrix, fit_logistic
from heliofeed.llm.text import iter_ngram_counts, iter_ngram_chunks
from heliofeed.session import cached, pin

NGRAM_ORDERS = (4, 5, 6)
# With fewer bits, the millions of n-grams in a long text would collide with the selected features.
HASH_BITS = 32
# Chi-squared critical value for one degree of freedom at p = 0.0001.
MIN_G_STATISTIC = 15.1
MIN_DOC_FREQUENCY = 3
# A window spans two adjacent blocks. The block size grows 4x until one window covers the text.
BLOCK_CHARS = 512

_FILTER_MASK = np.uint32((1 << 22) - 1)
# A sublinear TF quantized to steps of 1/256 fits in two bytes, however large the raw count.
_QUANTIZATION_STEPS = 256
_ENTRY_DTYPE = np.dtype([("feature", "<u4"), ("steps", "<u2")])
# Counting all n-grams needs over 100x the input size in memory.
_COUNT_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the selected n-grams, their log-odds weights per unit of TF, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 20_000,
    max_example_bytes: int = 64 << 20,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the full text of at most ``max_examples`` labelled documents.

    Documents are sampled by a hash of the id. If the sample exceeds ``max_example_bytes``, it is
    downsampled by a hash of the text, which bounds the model size and the training task's memory.

    Null ids and labels other than 0 and 1 are ignored. An id with both labels is treated as toxic,
    and an id with several texts uses the minimum. Null texts are treated as empty, and duplicate
    examples count once. With no examples, every text scores 0.5. Every n-gram that passes feature
    selection is used.
    """
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        F.col(id_column).alias("id"), to_utf8_bytes(F.col(text_column)).alias("text")
    )
    examples = pin(
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select("label", "text")
        .distinct()
    )
    examples = _limit_to_byte_budget(examples, max_example_bytes)
    vocab, log_ratios = _select_informative_ngrams(examples)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocab)

    def encode_features(texts: pa.Array) -> list:
        text_ids, _, features, counts = _count_ngrams_by_block(texts, vocab_bc.value)
        text_ids, features, counts = _sum_feature_counts(text_ids, features, counts)
        entries = np.rec.fromarrays(
            [features, sublinear_tf(counts) * _QUANTIZATION_STEPS], _ENTRY_DTYPE
        )
        starts = np.searchsorted(text_ids, np.arange(1, len(texts)))
        return [[row.tobytes() for row in np.split(entries, starts)]]

    encoded = with_computed_columns(
        examples, F.col("text"), encode_features, "counts binary"
    )
    weights, bias = _fit(encoded.select("label", "counts"), log_ratios, penalty)
    vocab_bc.unpersist()
    return ToxicityModel(vocab, weights * log_ratios, bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add a toxicity probability ``score`` and a ``predicted`` label of 1 or 0.

    The score is the maximum over the whole text and its windows. A score equal to the threshold
    is toxic. Null and empty texts get the model's base rate. Rows are scored independently without
    a shuffle, so duplicates are preserved.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.grams, model.weights, model.bias)
    )

    def score_batch(texts: pa.Array) -> list:
        vocab, weights, bias = model_bc.value
        log_odds = (
            _max_window_log_odds(
                *_count_ngrams_by_block(texts, vocab), weights, len(texts)
            )
            + bias
        )
        probabilities = (1 + np.tanh(log_odds / 2)) / 2
        return [probabilities, (probabilities >= threshold).astype(np.int32)]

    return with_computed_columns(
        docs, F.col(text_column), score_batch, "score double, predicted int"
    )


def sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency ``log2(1 + count)``, rounded to a multiple of 1/256.

    These multiples sum without rounding error, so the model does not depend on the partitioning.
    """
    return np.round(np.log2(1.0 + counts) * _QUANTIZATION_STEPS) / _QUANTIZATION_STEPS


def _limit_to_byte_budget(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Take examples in hash order while their cumulative size stays within ``max_bytes``."""
    size = F.length("text")
    sample_hash = F.xxhash64("text", "label")
    eligible = examples.filter(size <= max_bytes)
    hashes, sizes = (
        np.array(sorted(eligible.select(sample_hash, size).collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    over_budget = hashes[np.cumsum(sizes) > max_bytes]
    return (
        eligible.filter(sample_hash < int(over_budget[0]))
        if len(over_budget)
        else eligible
    )


def _fit(
    encoded: DataFrame, log_ratios: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and bias on the bounded sample in a single executor task.

    Only the coefficients are collected to the driver, and Spark can simply retry a lost task.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*batch.to_pydict().values())]
        weights, biases = fit_logistic(
            *_build_training_set(rows, log_ratios), 2, penalty
        )
        del rows
        release_memory()
        yield pa.record_batch(
            {"weights": [np.diff(weights).ravel()], "bias": np.diff(biases)}
        )

    fitted = (
        encoded.repartition(1)
        .mapInArrow(fit_partition, "weights array<double>, bias double")
        .collect()
    )
    weights, bias = fitted[0] if fitted else ([], 0.0)
    return np.array(weights), bias


def _build_training_set(
    rows: list[tuple[int, bytes]], log_ratios: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Build the scaled feature matrix and labels, sorted to be independent of partitioning."""
    rows = sorted(rows)
    row_nnz = np.array(
        [len(counts) // _ENTRY_DTYPE.itemsize for _, counts in rows], int
    )
    columns = np.empty(row_nnz.sum(), np.uint32)
    values = np.empty(row_nnz.sum())
    for (_, counts), stop in zip(rows, np.cumsum(row_nnz)):
        entries = np.frombuffer(counts, _ENTRY_DTYPE)
        row_slice = slice(stop - len(entries), stop)
        columns[row_slice] = entries["feature"]
        values[row_slice] = (
            log_ratios[entries["feature"]] / _QUANTIZATION_STEPS * entries["steps"]
        )
    row_ids = np.repeat(
        np.arange(len(rows), dtype=np.min_scalar_type(len(rows))), row_nnz
    )
    labels = np.array([label for label, _ in rows], int)
    return SparseMatrix(row_ids, columns, values, (len(rows), len(log_ratios))), labels


def _max_window_log_odds(
    text_ids: np.ndarray,
    blocks: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    """Return each text's maximum weighted sum over windows containing a feature, or 0 if none."""
    max_log_odds = np.full(n_texts, -np.inf)
    while len(text_ids):
        last_block = np.zeros(n_texts, np.int64)
        np.maximum.at(last_block, text_ids, blocks)
        n_windows = np.maximum(last_block, 1)
        window_ids = (np.cumsum(n_windows) - n_windows)[text_ids] + blocks
        left_idx = np.flatnonzero(blocks < n_windows[text_ids])
        right_idx = np.flatnonzero(blocks > 0)
        entry_idx = np.concatenate([left_idx, right_idx])
        windows = np.concatenate([window_ids[left_idx], window_ids[right_idx] - 1])
        windows, window_features, totals = _sum_feature_counts(
            windows, features[entry_idx], counts[entry_idx]
        )
        log_odds = np.bincount(windows, sublinear_tf(totals) * weights[window_features])
        np.maximum.at(
            max_log_odds,
            np.repeat(np.arange(n_texts), n_windows)[windows],
            log_odds[windows],
        )
        active = last_block[text_ids] > 1
        text_ids, blocks, features, counts = (
            v[active] for v in (text_ids, blocks >> 2, features, counts)
        )
    return np.where(np.isinf(max_log_odds), 0, max_log_odds)


def _count_ngrams_by_block(texts: pa.Array, vocab: np.ndarray) -> np.ndarray:
    """Return four parallel rows: text index, block index, index in sorted ``vocab``, and count."""
    prefilter = np.zeros(_FILTER_MASK + 1, bool)
    prefilter[vocab & _FILTER_MASK] = True
    results = [np.zeros((4, 0), np.int64)]
    text_offsets = np.zeros(len(texts), np.int64)
    for first_text, hashes_by_order, bounds in iter_ngram_chunks(
        texts, NGRAM_ORDERS, HASH_BITS
    ):
        offsets = text_offsets[first_text : first_text + len(bounds) - 1]
        for hashes in hashes_by_order:
            hits = np.flatnonzero(prefilter.take(hashes & _FILTER_MASK))
            hits = hits[
                vocab.take(np.searchsorted(vocab, hashes[hits]), mode="clip")
                == hashes[hits]
            ]
            text_ids = np.searchsorted(bounds, hits, "right") - 1
            blocks = (hits - bounds[text_ids] + offsets[text_ids]) // BLOCK_CHARS
            keys = blocks * len(texts) + first_text + text_ids
            keys, *feature_counts = _sum_feature_counts(
                keys, np.searchsorted(vocab, hashes[hits]), np.ones(len(hits))
            )
            results.append([keys % len(texts), keys // len(texts), *feature_counts])
        offsets += np.diff(bounds)
    return np.hstack(results)


def _sum_feature_counts(
    keys: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group by key and feature, and return the sorted pairs with their summed counts."""
    pairs, inverse = np.unique(keys << HASH_BITS | features, return_inverse=True)
    return *np.divmod(pairs, 1 << HASH_BITS), np.bincount(inverse, counts).astype(
        np.int64
    )


def _select_informative_ngrams(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select n-grams by G-test on the label; return their sorted hashes and log-count ratios."""
    counts = (
        examples.mapInArrow(
            _aggregate_ngram_stats,
            "gram long, holders long, clean double, toxic double",
        )
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in ("holders", "clean", "toxic")))
    )
    with cached(counts):
        totals = counts.agg(
            *(F.sum(name).alias(name) for name in ("clean", "toxic"))
        ).first()
        if not all(totals):
            return np.zeros(0, np.int64), np.zeros(0)
        grand_total = sum(totals)
        ngram_total = F.col("clean") + F.col("toxic")
        g_statistic = 2 * sum(
            F.when(
                observed > 0,
                observed * F.log(observed * grand_total / (margin * total)),
            ).otherwise(0)
            for name, total in totals.asDict().items()
            for observed, margin in (
                (F.col(name), ngram_total),
                (total - F.col(name), grand_total - ngram_total),
            )
        )
        # Smooth the ratio with two pseudocounts, split in proportion to the class sizes.
        clean_freq, toxic_freq = (
            F.col(name) / totals[name] + 2 / grand_total for name in ("clean", "toxic")
        )
        selected = (
            counts.filter(
                (F.col("holders") >= MIN_DOC_FREQUENCY)
                & (g_statistic >= MIN_G_STATISTIC)
            )
            .select("gram", F.log(toxic_freq / clean_freq))
            .collect()
        )
    vocab, log_ratios = np.array(sorted(selected), float).reshape(-1, 2).T
    return vocab.astype(np.int64), log_ratios


def _aggregate_ngram_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's document frequency and per-class TF sums for each slice of examples."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _COUNT_SLICE_BYTES):
            ngrams, counts = zip(
                *iter_ngram_counts(batch["text"][row_slice], NGRAM_ORDERS, HASH_BITS)
            )
            labels = np.repeat(
                batch["label"][row_slice].to_numpy(), list(map(len, ngrams))
            )
            tf = sublinear_tf(np.concatenate(counts))
            unique_ngrams, inverse = np.unique(
                np.concatenate(ngrams), return_inverse=True
            )
            class_sums = (
                np.bincount(inverse, tf * (labels == label)) for label in (0, 1)
            )
            columns = [
                unique_ngrams.astype(np.int64),
                np.bincount(inverse),
                *class_sums,
            ]
            if len(unique_ngrams):
                yield pa.record_batch(columns, ["gram", "holders", "clean", "toxic"])
    release_memory()
