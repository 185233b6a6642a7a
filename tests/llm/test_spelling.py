"""Test spelling variant grouping against brute force. The misspellings are synthetic."""

import random
from itertools import combinations, pairwise, product
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from heliofeed.llm import spelling
from heliofeed.llm.spelling import (
    PositionalGram,
    choose_pivots,
    group_variants,
    explode_words,
)
from heliofeed.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, get_physical_plan


def make_occurrences_df(spark, counts: dict[str | None, int]):
    counts_df = create_local_df(
        spark, list(counts.items()), {"word": "string", "n": "int"}
    )
    return counts_df.withColumn("form", F.expr("explode(sequence(1, n))")).repartition(
        3
    )


def are_near_matches(a: str, b: str) -> bool:
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def brute_force_corrections(counts: dict[str, int], ratio: int) -> list[tuple]:
    matches = {
        word: [other for other in counts if are_near_matches(word, other)]
        for word in counts
    }
    best_match = {
        w: min(matches[w], key=lambda other: (-counts[other], other))
        for w in counts
        if matches[w]
    }
    corrections = {
        word: match
        for word, match in best_match.items()
        if counts[match] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(matches[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


@pytest.mark.parametrize("count", [2, 3])
def test_pivots_are_minimum_weight_non_overlapping_grams(count):
    rng = random.Random(count)
    for _ in range(300):
        positions = sorted(rng.sample(range(9), 2 * count - 1))
        grams = [PositionalGram(rng.randint(0, 9), "ab", pos) for pos in positions]
        non_overlapping = [
            pivots
            for pivots in combinations(grams, count)
            if all(a.position + 2 <= b.position for a, b in pairwise(pivots))
        ]
        total_weights = {
            pivots: sum(gram.weight for gram in pivots) for pivots in non_overlapping
        }
        assert total_weights[choose_pivots(sorted(grams), count)] == min(
            total_weights.values()
        )


def test_corrections_ties_and_chains_match_hand_computed_results(spark):
    counts = {
        "letter": 625,
        "letler": 125,
        "lettle": 4,
        "letlers": 25,
        "lotlers": 5,
        "leter": 50,
    }
    counts |= {
        "bottle": 30,
        "battle": 30,
        "bittle": 6,
        "bettle": 7,
        "lonely": 5,
        None: 9,
    }
    assert_same_rows(
        group_variants(make_occurrences_df(spark, counts)).collect(),
        [
            ("letter", None, "letter", 625, 1, None),
            ("letler", "letter", "letter", 125, 2, 625),
            ("letlers", "letler", "letter", 25, 2, 125),
            ("lotlers", "letlers", "letter", 5, 1, 25),
            ("bottle", None, "bottle", 30, 3, None),
            ("battle", None, "battle", 30, 3, None),
            ("bittle", "battle", "battle", 6, 3, 30),
            ("bettle", None, "bettle", 7, 3, None),
            ("lonely", None, "lonely", 5, 0, None),
        ],
    )


@pytest.mark.parametrize("list_size, weighed", [(256, 1000), (2, 3)])
def test_dense_vocabulary_matches_brute_force(spark, monkeypatch, list_size, weighed):
    monkeypatch.setattr(spelling, "WEIGHED_GRAMS", weighed)
    rng = random.Random(list_size)
    words = [
        "".join(letters)
        for length in range(4, 9)
        for letters in product("ab", repeat=length)
    ]
    for _ in range(700):
        word = rng.choice(words[-60:])
        pos = rng.randrange(len(word) + 1)
        words.append(
            word[:pos] + rng.choice(["", *"cdé😀"]) + word[pos + rng.randint(0, 1) :]
        )
    counts = {word: 2 ** rng.randint(0, 6) for word in words if len(word) >= 4}
    variants_df = group_variants(
        make_occurrences_df(spark, counts),
        min_length=4,
        min_count=1,
        ratio=2,
        list_size=list_size,
    )
    assert_same_rows(variants_df.collect(), brute_force_corrections(counts, 2))


def test_explode_words_extracts_whole_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE-Straße, 3x×y aĀb", "extra"),
        (2, None, ""),
        (3, "", ""),
        *[(4, "A", "")] * 2,
    ]
    words_df = explode_words(documents(spark, rows, word="string"))
    expected = [(1, word) for word in ("École", "straße", "x×y", "a", "b")] + [
        (4, "a")
    ] * 2
    assert_same_rows(words_df.collect(), expected)


def test_handles_very_long_words_with_repeated_bigram(spark):
    long_word = "a" * 50_000
    docs_df = documents(spark, [(1, f"{long_word} " * 25), (2, f"{long_word}a " * 5)])
    lengths_df = group_variants(explode_words(docs_df)).selectExpr(
        "length(word)", "length(root)"
    )
    assert dict(lengths_df.collect()) == {50_000: 50_000, 50_001: 50_000}


def test_group_variants_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert group_variants(make_occurrences_df(spark, {})).collect() == []
    for invalid_kwargs in ({"min_length": 3}, {"ratio": 1}):
        with pytest.raises(ValueError, match="must be"):
            group_variants(make_occurrences_df(spark, {}), **invalid_kwargs)


def test_one_edit_pairs_use_only_equi_joins(spark):
    vocabulary_df = create_local_df(
        spark, [("letter", 9), ("latter", 5)], {"word": "string", "n": "long"}
    )
    plan = get_physical_plan(spelling.find_one_edit_pairs(vocabulary_df))
    assert (
        "SortMergeJoin" in plan and "Cartesian" not in plan and "NestedLoop" not in plan
    )
