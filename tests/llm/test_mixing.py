"""Test per-source targets, the knapsack solver and the resulting data mix plan."""

import random
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pytest

from heliofeed.llm.mixing import (
    fit_budget,
    plan_mix,
    explode_copies,
    compute_source_targets,
    word_count,
)
from heliofeed.llm.queries import source_mix
from heliofeed.session import create_local_df
from tests.llm.corpus import documents

SIZED_DOC_LAYOUT = {
    "doc_id": "bigint",
    "source": "string",
    "size": "bigint",
    "copies": "string",
}


def test_excess_target_of_capped_source_is_redistributed():
    sizes = {"b": 100, None: 100, "B": 10, "c": 0, "d": 190}
    targets = compute_source_targets(sizes, (3, 1, 2), total_share=1.5, max_copies=2)
    assert targets == {"B": 20, "b": 116, "c": 0, "d": 348, None: 116}
    assert compute_source_targets(sizes, {"b": 1}, 1.5, 2) == {
        **dict.fromkeys(sizes, 0),
        "b": 200,
    }
    with pytest.raises(ValueError):
        compute_source_targets(sizes, (1, -1), 1, 2)


def test_fit_budget_matches_brute_force_optimum():
    rng = random.Random(0)
    for seed in range(200):
        lengths = np.array(rng.sample(range(1, 60), 3)) * rng.choice([1, 4])
        counts = np.array([rng.randint(1, 6) for _ in lengths])
        budget = rng.randint(0, lengths @ counts)
        selected = fit_budget(lengths, counts, budget, seed)
        candidates = product(*(range(count + 1) for count in counts))
        assert (0 <= selected).all() and (selected <= counts).all()
        assert abs(lengths @ selected - budget) == min(
            abs(lengths @ c - budget) for c in candidates
        )


def test_huge_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 3001)
    counts = np.full(3000, 10**7)
    budget = int(lengths @ counts) // 3 + 1
    selected = fit_budget(lengths, counts, budget, seed=0)
    assert (
        lengths @ selected == budget and np.abs(selected / counts - 1 / 3).max() < 0.01
    )


@pytest.mark.parametrize("budget", [10_005_500, 3_000_700, 19_900_300, 20_009_997])
def test_fit_budget_is_optimal_for_large_budget_with_similar_lengths(budget):
    lengths = np.array([1000, 1001])
    counts = np.array([10_000, 10_000])
    selected = fit_budget(lengths, counts, budget, seed=0)
    remainders = budget - 1001 * np.arange(10_001)
    min_error = np.abs(
        remainders - 1000 * np.round(remainders / 1000).clip(0, 10_000)
    ).min()
    assert (0 <= selected).all() and (selected <= counts).all()
    assert abs(lengths @ selected - budget) == min_error


def test_unreachable_budget_has_low_peak_memory():
    lengths = np.array([7, 2048, 4096, 8192])
    counts = np.array([1, *[10**6] * 3])
    tracemalloc.start()
    selected = fit_budget(lengths, counts, 2048 * 3_000_000 + 1000, seed=0)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lengths @ selected == 2048 * 3_000_000 + 7 and peak_bytes < 10 << 20


def test_sample_data_mix_is_optimal_for_each_source(spark, sample_dir):
    mix_rows = source_mix(spark, sample_dir).collect()
    for source in {row.source for row in mix_rows}:
        docs, subset_sum_bits = [row for row in mix_rows if row.source == source], 1
        for row in docs:
            subset_sum_bits |= subset_sum_bits << row.size
        full_passes, remainder = divmod(docs[0].target, docs[0].source_size)
        subset_sums = [
            total
            for total, bit in enumerate(reversed(bin(subset_sum_bits)))
            if bit == "1"
        ]
        partial_pass_size = (
            sum(row.taken for row in docs) - full_passes * docs[0].source_size
        )
        assert abs(partial_pass_size - round(remainder)) == min(
            abs(t - round(remainder)) for t in subset_sums
        )


def test_sources_meet_targets_regardless_of_partitioning(spark, many_partitions):
    rng = random.Random(1)
    sources = ["a", "b", "", None]
    rows = [(n, rng.choice(sources), rng.randint(1, 90), "x") for n in range(900)]
    rows += [(1000 + n, "hot", 7, "x") for n in range(3000)] + [
        (None, "hot", 1, "x")
    ] * 50
    rows += [
        (5000, "a", None, "x"),
        (5001, "a", 0, "x"),
        (5002, "nothing", 0, "x"),
        *rows[:20],
    ]
    docs_df = create_local_df(spark, rows, SIZED_DOC_LAYOUT)
    first_df, second_df = (
        plan_mix(docs_df.repartition(n), (3, 1, 2), total_share=1.5) for n in (2, 7)
    )
    plan_rows = first_df.collect()
    assert Counter(plan_rows) == Counter(second_df.collect()) and len(plan_rows) == len(
        rows
    )

    selected_sizes = Counter()
    for row in plan_rows:
        selected_sizes[row.source, row.target] += (row.size or 0) * row.copies
        assert 0 <= row.copies <= (2 if row.size else 0)
    assert [
        key for key, size in selected_sizes.items() if abs(size - key[1]) > 0.5
    ] == []
    assert sum(target for _, target in selected_sizes) == pytest.approx(
        1.5 * sum(r[2] or 0 for r in rows)
    )
    assert explode_copies(first_df).count() == sum(row.copies for row in plan_rows)


def test_word_count_handles_null_empty_and_very_long_texts(spark):
    docs_df = documents(
        spark, [(1, None), (2, ""), (3, " a\tb\x0bc\xa0d "), (4, "w " * 500_000)]
    )
    word_counts = docs_df.select("doc_id", word_count(docs_df.text)).collect()
    assert dict(word_counts) == {1: 0, 2: 0, 3: 3, 4: 500_000}


def test_plan_mix_handles_empty_input_and_rejects_too_many_sources(spark):
    assert plan_mix(create_local_df(spark, [], SIZED_DOC_LAYOUT), (1,)).collect() == []
    with pytest.raises(ValueError, match="more than 1"):
        plan_mix(
            create_local_df(
                spark, [(1, "a", 1, ""), (2, "b", 1, "")], SIZED_DOC_LAYOUT
            ),
            (1,),
            max_sources=1,
        )
