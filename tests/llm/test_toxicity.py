"""Test the toxicity classifier on held-out texts. The insults are made up for the tests."""

import random
import tracemalloc
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from heliofeed.llm import toxicity
from heliofeed.llm.logistic import fit_logistic, softmax
from heliofeed.llm.queries import toxicity_scores
from heliofeed.llm.tables import read_corpus_table
from heliofeed.llm.text import CHUNK_CHARS, iter_ngram_counts, iter_ngram_chunks
from heliofeed.llm.toxicity import (
    BLOCK_CHARS,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from heliofeed.session import create_local_df
from tests.llm.corpus import documents, generate_text

LABEL_LAYOUT = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ("zorkwit", "numpty", "würstling")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(30, n)} {INSULTS[n % 3] if n % 4 == 0 else ''}")
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    rows += [(500, None), (None, "zorkwit"), rows[0]]
    labels += [(500, 0), (None, 1), (1, None), (2, 7), (0, 0), (999, 1)]
    return train_toxicity_model(
        documents(spark, rows), create_local_df(spark, labels, LABEL_LAYOUT)
    )


def test_flags_insult_at_any_position_but_not_long_clean_text(spark, model):
    long_text = generate_text(300_000, "long")
    rows = [
        (1, f"{long_text} Zorkwit!", "x"),
        (2, long_text, "x"),
        (3, "WÜRSTLING", "x"),
        (4, None, "x"),
    ]
    rows += [(5, "", None), (None, generate_text(9, 9), "x"), rows[2]]
    scored_df = score_toxicity(documents(spark, rows, score="string"), model)
    assert scored_df.columns == ["doc_id", "text", "score", "predicted"]
    predictions = scored_df.select("doc_id", "score", "predicted").collect()
    assert sorted(row.doc_id for row in predictions if row.predicted) == [1, 3, 3]
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_score_increases_with_repetition_and_ignores_chunk_boundaries(spark, model):
    # The padding shifts the insult across the boundary between two n-gram chunks.
    rows = [(n, f"{' ' * (CHUNK_CHARS - n)}numpty") for n in range(8)]
    rows += [(8, "numpty"), (9, "numpty " * 3), (10, "numpty " * 1000)]
    scores = [
        score_toxicity(documents(spark, [row]), model).first().score for row in rows
    ]
    assert len(set(scores[:9])) == 1 and scores[8] < scores[9] <= scores[10] <= 1


def test_scores_match_python_reference_and_clean_text_does_not_mask_insults(spark):
    weights = {"zork": 3.0, "kind": -0.5, "gentle": -0.25, "mehx": 0.125}

    def hash_ngram(ngram: str) -> int:
        return next(iter_ngram_chunks(pa.array([ngram.encode()]), (len(ngram),), 32))[
            1
        ][0, 1]

    def compute_reference_score(text: str) -> float:
        padded, block_size, window_scores = f" {text} ", BLOCK_CHARS, []
        matches = [
            (pos, g)
            for g in weights
            for pos in range(len(padded))
            if padded.startswith(g, pos)
        ]
        while block_size < 4 * max(len(padded), BLOCK_CHARS):
            for start_block in range(
                max(max(matches, default=[0])[0] // block_size, 1)
            ):
                counts = Counter(
                    ngram
                    for pos, ngram in matches
                    if 0 <= pos // block_size - start_block < 2
                )
                window_scores += [
                    sum(weights[g] * np.log2(1 + n) for g, n in counts.items())
                ] * bool(counts)
            block_size *= 4
        return 1 / (1 + np.exp(1 - max(window_scores, default=0)))

    rng = random.Random(0)
    filler = "kind gentle " + "o" * 4000
    words = [*weights, "o" * 300]
    texts = [f"{filler * 70} zork zork zork", filler * 70, "mehx " * 3000, ""]
    texts += [" ".join(rng.choices(words, [1, 4, 4, 4, 9], k=3 * n)) for n in range(60)]
    ngram_hashes, ngram_weights = zip(
        *sorted((hash_ngram(ngram), weight) for ngram, weight in weights.items())
    )
    fixed_model = ToxicityModel(
        np.array(ngram_hashes, np.int64), np.array(ngram_weights), -1.0
    )
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), fixed_model)
    scores = [
        score for _, score in sorted(scored_df.select("doc_id", "score").collect())
    ]
    assert (
        scores == pytest.approx(list(map(compute_reference_score, texts)), abs=2e-3)
        and scores[0] > 0.9 > scores[1]
    )


def test_detects_rare_insults_in_large_vocabulary(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(70)]
    train_words = insults[:60] * 16 + insults[60:] * 8 + [""] * 4000
    docs_df = documents(
        spark,
        [(n, f"{generate_text(10, n)} {word}") for n, word in enumerate(train_words)],
    )
    labels_df = create_local_df(
        spark,
        [(n, int(bool(word))) for n, word in enumerate(train_words)],
        LABEL_LAYOUT,
    )
    held_out_rows = [
        (n, f"{generate_text(10, f'new {n}')} {word}")
        for n, word in enumerate([*insults, ""])
    ]
    scored_df = score_toxicity(
        documents(spark, held_out_rows), train_toxicity_model(docs_df, labels_df)
    )
    assert sorted(row.doc_id for row in scored_df.collect() if row.predicted) == list(
        range(70)
    )


def test_training_is_independent_of_partitioning_and_needs_both_classes(spark):
    docs_df = documents(
        spark, [(n, f"{generate_text(20, n)} {'numpty ' * (n % 3)}") for n in range(90)]
    )
    labels_df = create_local_df(
        spark, [(n, int(n % 3 > 0)) for n in range(90)], LABEL_LAYOUT
    )
    model_a, model_b = (
        train_toxicity_model(docs_df.repartition(num_partitions), labels_df)
        for num_partitions in (1, 7)
    )
    assert len(model_a.grams) and model_a.weights.tolist() == model_b.weights.tolist()
    single_class_model = train_toxicity_model(docs_df, labels_df.filter("toxic = 0"))
    assert score_toxicity(docs_df, single_class_model).filter("predicted = 1").isEmpty()


def test_untrained_model_scores_one_half_and_threshold_is_inclusive(spark):
    untrained_model = train_toxicity_model(
        documents(spark, []), create_local_df(spark, [], LABEL_LAYOUT)
    )
    (row,) = score_toxicity(
        documents(spark, [(1, "text")]), untrained_model, threshold=0.5
    ).collect()
    assert (row.score, row.predicted) == (0.5, 1)
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_accuracy_and_precision_on_held_out_sample_data(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir).filter("held_out")
    labeled_rows = scores_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    flagged_labels = [row.toxic for row in labeled_rows if row.predicted]
    assert np.mean([row.predicted == row.toxic for row in labeled_rows]) > 0.9
    assert len(flagged_labels) >= 5 and np.mean(flagged_labels) > 0.9


def test_logistic_regression_recovers_known_probabilities():
    features = np.repeat([[0.0], [1.0]], 1000, axis=0)
    labels = np.repeat([0, 1, 0, 1], [900, 100, 300, 700])
    weights, biases = fit_logistic(features, labels, 2, penalty=1e-3)
    assert softmax(np.array([[0], [1]]) @ weights + biases)[:, 1] == pytest.approx(
        [0.1, 0.7], 0.01
    )


def test_training_set_over_byte_limit_is_downsampled_and_model_still_learns(spark):
    rows = [
        (n, f"{generate_text(30, n)} {'zorkwit' * (n % 4 == 0)}") for n in range(400)
    ]
    rows += [
        (n, f"{generate_text(9000, n)} {'numpty ' * 2000}") for n in range(400, 440, 4)
    ]
    labels_df = create_local_df(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows], LABEL_LAYOUT
    )
    downsampled_model = train_toxicity_model(
        documents(spark, rows), labels_df, max_example_bytes=40_000
    )
    scored_df = score_toxicity(
        documents(spark, [(1, "zorkwit"), (2, "numpty"), (3, "")]), downsampled_model
    )
    learned_score, excluded_score, empty_score = (
        row.score for row in sorted(scored_df.collect())
    )
    assert learned_score > 0.7 and excluded_score == empty_score


def test_ngram_aggregation_of_large_batch_has_low_peak_memory():
    texts = [generate_text(300, n).encode() for n in range(800)]
    batch = pa.record_batch({"label": [n % 2 for n in range(800)], "text": texts})
    tracemalloc.start()
    try:
        total_doc_freq = sum(
            np.sum(stats["holders"].to_numpy())
            for stats in toxicity._aggregate_ngram_stats([batch])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    ngram_counts = iter_ngram_counts(
        batch["text"], toxicity.NGRAM_ORDERS, toxicity.HASH_BITS
    )
    assert total_doc_freq == sum(len(ngrams) for ngrams, _ in ngram_counts)
    assert peak_bytes < 40e6
