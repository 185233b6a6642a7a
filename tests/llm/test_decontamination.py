"""Tests that benchmark n-gram matching agrees with a brute-force, word-by-word search."""

import random
import re

import pytest

from heliofeed.llm import window_join
from heliofeed.llm.decontamination import find_contamination
from heliofeed.llm.expected import BENCHMARK_OVERLAP_SQL
from heliofeed.llm.frames import store
from heliofeed.llm.queries import benchmark_overlap
from heliofeed.operators import grouping
from heliofeed.session import create_local_df
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpus import run_corpus_sql, documents, get_physical_plan, generate_text

BENCHMARK_ITEM_LAYOUT = {"item_id": "bigint", "text": "string"}


def brute_force_contamination(text, items, window):
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(window, len(item))
        ngrams = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if width
        }
        for i in range(len(tokens)):
            if tuple(tokens[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(tokens),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 300}, {"block_bytes": 0, "filter_bytes": 8}]
)
def test_block_and_table_strategies_match_brute_force(spark, sizes):
    rng = random.Random(1)

    def random_text(max_words):
        tokens = rng.choices(
            ["a", "B", "b", "É", "é", "7", "x-y"], k=rng.randint(0, max_words)
        )
        return rng.choice([" ", ", ", "\n", "_"]).join(tokens)

    items = [(n, random_text(12)) for n in range(8, 40)] + [
        (None, "q r"),
        (3, None),
        (4, "?!"),
        (5, "z"),
    ]
    items += items[:3]
    rows = [(n, random_text(40)) for n in range(150)]
    rows += [
        (None, "Q; r z"),
        (200, None),
        (201, ""),
        (202, "q"),
        (203, "r"),
        *rows[:2],
    ]
    result_df = find_contamination(
        documents(spark, rows),
        create_local_df(spark, items, BENCHMARK_ITEM_LAYOUT),
        window=4,
        **sizes,
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "hit_words", "item_ids").collect(),
        [(doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_detects_match_at_end_of_long_text_and_ignores_nine_word_overlap(spark, limit):
    item = generate_text(12, "item")
    rows = [
        (1, f"{generate_text(300_000, 1)} {item}", "x"),
        (2, " ".join(item.split()[:9]), "x"),
    ]
    docs_df = documents(spark, rows, n_words="string")
    result_df = find_contamination(
        docs_df,
        create_local_df(spark, [(7, item)], BENCHMARK_ITEM_LAYOUT),
        block_bytes=limit,
    )
    assert sorted(
        result_df.select("doc_id", "n_words", "hit_words", "item_ids").collect()
    ) == [
        (1, 300_012, list(range(300_000, 300_012)), ["7"]),
        (2, 9, [], []),
    ]


@pytest.mark.parametrize(("blocks", "broadcast_rows"), [(2, 1000), (100, 0)])
def test_large_benchmark_scans_corpus_three_times_without_materializing_text(
    spark, monkeypatch, blocks, broadcast_rows
):
    stored_dfs = []
    rows_read = spark.sparkContext.accumulator(0)

    def store_spy(df):
        stored_dfs.append(store(df))
        return stored_dfs[-1]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(window_join, "store", store_spy)
    monkeypatch.setattr(grouping, "BROADCAST_ROWS", broadcast_rows)
    items = [(n, generate_text(12, f"item {n}")) for n in range(12)]
    contaminated_text = " ".join(text for _, text in items)
    rows = [
        (n, contaminated_text if n % 3 == 0 else generate_text(50, n), "mine")
        for n in range(90)
    ]
    docs_df = documents(spark, rows, digest="string")
    result_df = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        create_local_df(spark, items, BENCHMARK_ITEM_LAYOUT),
        block_bytes=len(contaminated_text) // blocks,
    )
    assert result_df.columns == [*docs_df.columns, "n_words", "hit_words", "item_ids"]
    assert_same_rows(
        result_df.drop("text").collect(),
        [
            (n, digest, *brute_force_contamination(text, items, 10))
            for n, text, digest in rows
        ],
    )
    assert rows_read.value == 3 * len(rows)
    assert (
        all("text" not in df.columns for df in stored_dfs)
        and stored_dfs[-1].count() == 1
    )


def test_handles_empty_corpus_or_benchmark(spark):
    items_df = create_local_df(spark, [(1, "a b")], BENCHMARK_ITEM_LAYOUT)
    assert find_contamination(documents(spark, []), items_df).count() == 0
    assert (
        find_contamination(documents(spark, []), items_df, block_bytes=0).count() == 0
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), items_df.limit(0)
    ).collect()
    assert (row.n_words, row.hit_words, row.item_ids) == (2, [], [])


def test_sample_matches_reference_sql_without_shuffle(spark, sample_dir):
    result_df = benchmark_overlap(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_table(result_df, run_corpus_sql(BENCHMARK_OVERLAP_SQL, sample_dir))
