"""Tests for language mixture detection, using three synthetic languages with some shared letters."""

from itertools import combinations, product

import numpy as np
import pytest

from heliofeed.llm.language import (
    identify_languages,
    infer_mixture,
    train_language_model,
)
from heliofeed.llm.queries import language_mixtures
from heliofeed.llm.tables import read_corpus_table
from tests.llm.corpus import documents, generate_text

ALPHABETS = {"xx": "abcdefgh", "yy": "efghijkl", "zz": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(200, n, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS, "xx"] * 15)
    ]
    rows += [(None, None, "yy"), (99, generate_text(50, 0), None), rows[0]]
    return train_language_model(documents(spark, rows, lang="string"))


def run_language_identification(spark, model, texts):
    docs_df = documents(
        spark, [(n, text, "x") for n, text in enumerate(texts)], score="string"
    )
    return sorted(identify_languages(docs_df, model).collect())


def test_recovers_language_proportions_and_ignores_noise_words(spark, model):
    mixed_text = f"{generate_text(700, 'a', ALPHABETS['yy'])} {generate_text(300, 'b', ALPHABETS['zz'])}"
    long_text = f"{generate_text(2000, 'c', ALPHABETS['zz'])} {generate_text(200_000, 'd', ALPHABETS['xx'])}"
    mixed_row, monolingual_row, long_row = run_language_identification(
        spark,
        model,
        [mixed_text, f"{generate_text(500, 'e', ALPHABETS['xx'])} ij", long_text],
    )
    assert dict(mixed_row.languages) == pytest.approx({"yy": 0.7, "zz": 0.3}, abs=0.03)
    assert (mixed_row.lang_pred, mixed_row.score) == tuple(mixed_row.languages[0])
    assert monolingual_row.languages == [("xx", 1.0)]
    assert [lang for lang, _ in long_row.languages] == ["xx", "zz"]


def brute_force_best_likelihood(likelihoods, counts, penalty):
    """Return the mixture with the highest penalised log-likelihood.

    Grid-searches every subset of languages, with mixture weights in steps of 0.01.
    """
    candidates = []
    for size in (1, 2, 3):
        free_weights = [
            weights
            for weights in product(range(1, 100), repeat=size - 1)
            if sum(weights) < 100
        ]
        grid = (
            np.array([(*weights, 100 - sum(weights)) for weights in free_weights]) / 100
        )
        for subset in combinations(range(3), size):
            log_likelihoods = counts @ np.log(likelihoods[:, subset] @ grid.T)
            score = log_likelihoods.max() - size * penalty * np.log1p(counts.sum())
            candidates.append(
                (score, dict(zip(subset, grid[log_likelihoods.argmax()])))
            )
    return max(candidates, key=lambda candidate: candidate[0])[1]


@pytest.mark.parametrize(
    "shares",
    [(1, 0, 0), (0, 0.6, 0.4), (0.1, 0, 0.9), (0.5, 0.3, 0.2), (0.001, 0.999, 0)],
)
def test_inferred_mixture_matches_grid_search(shares):
    rng = np.random.default_rng(0)
    distributions = rng.dirichlet(np.full(200, 0.3), 3).T
    likelihoods = (
        0.99 * distributions / distributions.mean(axis=1, keepdims=True) + 0.01
    )
    counts = rng.multinomial(2000, distributions @ shares)
    actual = dict(infer_mixture(likelihoods.astype(np.float32), counts, 4.0))
    assert actual == pytest.approx(
        brute_force_best_likelihood(likelihoods, counts, 4.0), abs=0.015
    )


def test_breaks_ties_by_amount_of_training_text(spark):
    rows = [(1, "abc", "aa"), (2, "abc", "bb"), (3, "abc", "bb")]
    tied_model = train_language_model(documents(spark, rows, lang="string"))
    assert run_language_identification(spark, tied_model, ["abc"])[0].languages == [
        ("bb", 1.0)
    ]


def test_handles_texts_with_no_letters_or_only_unseen_letters(spark, model):
    predictions = run_language_identification(
        spark, model, [None, "", "12 + 3 = 15!", "ABC", "ABC", "語"]
    )
    assert [(row.lang_pred, row.score) for row in predictions] == [
        *[("und", 0.0)] * 3,
        *[("xx", 1.0)] * 2,
        ("xx", 0.0),
    ]


def test_handles_empty_input_and_rejects_too_many_languages(spark, model):
    empty_df = documents(spark, [], lang="string")
    assert identify_languages(empty_df, model).collect() == []
    assert (
        run_language_identification(spark, train_language_model(empty_df), ["abc"])[
            0
        ].lang_pred
        == "und"
    )
    two_languages_df = documents(spark, [(1, "", "a"), (2, "", "b")], lang="string")
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(two_languages_df, max_languages=1)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        language_mixtures(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.98
    assert all(0 <= row.score <= 1 for row in predictions)
