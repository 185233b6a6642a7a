"""Language identification with support for multilingual documents.

A document is modelled as a mixture of per-language character n-gram distributions, as in Lui, Lau
and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
Expectation-maximisation estimates the proportions. A language is added to the document's set only
if it raises the log-likelihood by more than a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.frames import to_utf8_bytes, slice_by_bytes, with_computed_columns
from heliofeed.llm.text import NO_GRAM, iter_ngram_counts, iter_ngram_chunks

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3)
HASH_BITS = 16
# Weight for interpolating each language's distribution with the average over all languages.
SMOOTHING = 0.01
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending training size, and their n-gram likelihoods relative to the average.

    ``likelihoods`` has one row per n-gram hash. The row is all zeros for a hash unseen in training.
    """

    languages: tuple[str, ...]
    likelihoods: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model from the n-gram counts of all labelled rows. Duplicate rows count each time.

    The model holds ``2 ** HASH_BITS`` values per language. More than ``max_languages`` languages
    raise ``ValueError``, which bounds the data that is collected and broadcast.
    """
    labelled_df = docs.select(
        F.col(language_column).cast("string").alias("language"),
        to_utf8_bytes(F.col(text_column)).alias("text"),
    ).filter("language IS NOT NULL")
    language_rows = (
        labelled_df.select("language").distinct().limit(max_languages + 1).collect()
    )
    languages = sorted(row.language for row in language_rows)
    if len(languages) > max_languages:
        raise ValueError(f"{language_column} has more than {max_languages} values")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) << HASH_BITS, np.int64)
        language_offsets = {
            language: i << HASH_BITS for i, language in enumerate(languages)
        }
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                doc_offsets = [
                    language_offsets[language]
                    for language in batch["language"][chunk].to_pylist()
                ]
                for first_doc, ngrams, bounds in iter_ngram_chunks(
                    batch["text"][chunk], NGRAM_ORDERS, HASH_BITS
                ):
                    offsets = np.repeat(
                        doc_offsets[first_doc : first_doc + len(bounds) - 1],
                        np.diff(bounds),
                    )
                    np.add.at(counts, (ngrams + offsets).ravel(), 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch([seen, counts[seen]], ["cell", "n"])

    totals = (
        labelled_df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << HASH_BITS))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    counts[:, NO_GRAM] = 0
    return _build_model_from_counts(languages, counts)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    penalty: float = 4.0,
) -> DataFrame:
    """Add ``lang_pred``, its proportion as ``score``, and all ``languages`` with their shares.

    Each additional language must raise the log-likelihood by ``penalty`` times the log of the n-gram
    count. Text that is null or has no letters is labelled ``und`` with score 0, as is all text if
    the model has no languages. Ties go to the language with more training text. Text with no known
    n-grams gets the language with the most training text and score 0. Rows are processed
    independently, without a shuffle.
    """
    languages = model.languages
    likelihoods_bc = docs.sparkSession.sparkContext.broadcast(model.likelihoods)

    def identify_batch(texts: pa.Array) -> list:
        likelihoods = likelihoods_bc.value
        in_vocabulary = likelihoods.any(axis=1)
        mixtures = []
        for text, (ngrams, counts) in zip(
            texts.to_pylist(), iter_ngram_counts(texts, NGRAM_ORDERS, HASH_BITS)
        ):
            if not languages or not any(
                map(str.isalpha, text.decode(errors="replace"))
            ):
                mixtures.append([])
                continue
            is_known = in_vocabulary[ngrams]
            mixture = infer_mixture(
                likelihoods[ngrams[is_known]], counts[is_known], penalty
            )
            mixtures.append([(languages[i], share) for i, share in mixture])
        top_predictions = [
            mixture[0] if mixture else (UNDETERMINED, 0.0) for mixture in mixtures
        ]
        return [*zip(*top_predictions), mixtures]

    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return with_computed_columns(docs, F.col(text_column), identify_batch, schema)


def infer_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> list[tuple[int, float]]:
    """Return the column index and share of each selected language, largest share first.

    ``likelihoods`` has one row per counted n-gram. Languages are tried greedily, ordered by their
    share in the mixture of all languages. That mixture's log-likelihood is an approximate upper
    bound for any subset, so the search stops once the remaining gain cannot exceed the penalty.
    """
    if not len(counts):
        return [(0, 0.0)]
    by_language = np.ascontiguousarray(likelihoods.T)
    counts = counts.astype(np.float32)
    min_gain = penalty * np.log1p(counts.sum())
    overall_shares, upper_bound = _estimate_proportions(by_language, counts)
    top_language, *candidates = np.argsort(-overall_shares, kind="stable").tolist()
    selected = [top_language]
    shares = [1.0]
    log_likelihood = counts @ np.log(by_language[top_language])
    for language in candidates:
        if upper_bound - log_likelihood <= min_gain:
            break
        new_shares, new_log_likelihood = _estimate_proportions(
            by_language[[*selected, language]], counts
        )
        if new_log_likelihood - log_likelihood > min_gain:
            selected = [*selected, language]
            shares = new_shares.tolist()
            log_likelihood = new_log_likelihood
    return sorted(zip(selected, shares), key=lambda pair: (-pair[1], pair[0]))


def _estimate_proportions(
    by_language: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate the language proportions by EM and return them with their log-likelihood."""
    shares = np.full(len(by_language), 1 / len(by_language), np.float32)
    frequencies = counts / counts.sum()
    for _ in range(_MAX_ITERATIONS):
        previous = shares
        shares = previous * by_language.dot(frequencies / previous.dot(by_language))
        if max(map(abs, (shares - previous).tolist())) < _TOLERANCE:
            break
    return shares / shares.sum(), counts @ np.log(shares.dot(by_language))


def _build_model_from_counts(languages: list[str], counts: np.ndarray) -> LanguageModel:
    totals = counts.sum(axis=1)
    order = np.argsort(-totals, kind="stable")
    frequencies = counts[order] / np.maximum(totals[order], 1)[:, None]
    average = frequencies.sum(axis=0) / max(len(languages), 1)
    relative = (1 - SMOOTHING) * frequencies / np.where(average > 0, average, 1)
    likelihoods = (relative + SMOOTHING * (average > 0)).T
    return LanguageModel(
        tuple(languages[i] for i in order),
        np.ascontiguousarray(likelihoods, np.float32),
    )
