"""Test MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np

from heliofeed.llm.expected import NEAR_DUPLICATES_SQL
from heliofeed.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from heliofeed.llm.queries import near_duplicates
from heliofeed.llm.shingles import compute_intersection_sizes, compute_signature
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpus import run_corpus_sql, documents, generate_text, words


def brute_force_duplicate_groups(rows):
    def get_shingles(text):
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, x), (b, y) in combinations(shingle_sets, 2):
        if x and None not in (a, b) and 100 * len(x & y) >= 75 * len(x | y):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def edited(base_words, num_edits, seed):
    edited_words = list(base_words)
    for i, word in zip(
        random.Random(seed).sample(range(len(base_words)), num_edits),
        words(num_edits, seed),
    ):
        edited_words[i] = word
    return edited_words


def test_groups_match_brute_force_with_small_tiles(spark, many_partitions):
    base = words(120, "base")
    passage = generate_text(70, "passage")
    chain = [words(100, "chain")]
    for step in range(25):
        chain.append(edited(chain[-1], 2, f"step {step}"))
    texts = [" ".join(edited(base, n % 7, n)) for n in range(140)]
    texts += [" ".join(revision) for revision in chain]
    texts += [f"{passage} {generate_text(5 + n % 20, n)}" for n in range(60)]
    texts += [generate_text(40, f"alone {n}") for n in range(20)]
    # A Jaccard similarity of 12/16 is exactly at the threshold; 11/16 is below it.
    at_threshold = words(20, "edge")
    below_threshold = words(20, "other")
    texts += [
        " ".join(at_threshold),
        " ".join(at_threshold[:16]),
        " ".join(below_threshold),
        " ".join(below_threshold[:15]),
    ]
    texts += [
        None,
        None,
        "",
        " \t",
        "Two words",
        "two\nWORDS",
        "two words more",
        "É",
        "é",
    ]
    texts += [
        "a " * 9,
        "a " * 5,
        generate_text(60_000, "long"),
        generate_text(59_000, "long"),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -5))
    rows += [
        rows[0],
        (None, " ".join(base)),
        (900, "two words"),
        (900, " ".join(at_threshold)),
    ]

    small_tile_config = SimilarityConfig(tile_rows=16, tile_shingles=1600)
    actual = group_near_duplicates(documents(spark, rows), small_tile_config).collect()
    assert_same_rows(actual, brute_force_duplicate_groups(rows))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(50, 1)
    rows = [(2, text, "a"), (2, text, "a"), (3, f"{text} end", "b"), (4, None, "c")]
    rows += [(None, text, "d")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, kept="string"))
    assert_same_rows(deduplicated_df.collect(), [rows[0], rows[3], rows[4]])


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        near_duplicates(spark, sample_dir),
        run_corpus_sql(NEAR_DUPLICATES_SQL, sample_dir),
    )


def test_signature_collisions_are_binomial_and_meet_match_threshold():
    rng = np.random.default_rng(0)
    multipliers = rng.integers(2**64, size=64, dtype=np.uint64) | 1
    collisions = []
    for _ in range(2000):
        hashes = rng.integers(2**64, size=40, dtype=np.uint64)
        signatures = compute_signature(hashes[:35], multipliers), compute_signature(
            hashes[5:], multipliers
        )
        collisions.append((signatures[0] == signatures[1]).sum())
    assert abs(np.mean(collisions) - 48) < 0.3 and abs(np.var(collisions) - 12) < 1.5
    assert min(collisions) >= SimilarityConfig().matches > 30


def test_intersection_sizes_span_multiple_column_blocks():
    left = [np.arange(5000), np.arange(0)]
    assert compute_intersection_sizes(
        left, [np.arange(100, 9000), np.array([7, -1])]
    ).tolist() == [[4900, 1], [0, 0]]
