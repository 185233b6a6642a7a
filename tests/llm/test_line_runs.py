"""Tests that deduplication of repeated line runs agrees with a brute-force search."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from heliofeed.llm.line_runs import remove_repeated_runs
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, get_physical_plan, generate_text


def brute_force_line_runs(rows, min_chars):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_positions = text.split("\n"), set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:stop])
                if run in seen and sum(len(line) + 1 for line in run) >= min_chars:
                    removed_positions.update(range(start, stop))
                seen.add(run)
        results.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_positions
                ),
            )
        )
    return results


@pytest.mark.parametrize("min_chars", [6, 25])
def test_matches_brute_force(spark, many_partitions, min_chars):
    rng = random.Random(min_chars)
    line_pool = ["", "a", "b", "cc", "ddd", "é" * 5, "f" * 12, "g" * 30]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 25)))) for n in range(80)
    ]
    rows += [(100 + n, f"{n}\n{text}\nend {n}") for n, text in rows[:10]]
    rows += [(200, "a\n" * 60), (201, rows[3][1])]
    cleaned_df = remove_repeated_runs(documents(spark, rows), min_chars=min_chars)
    assert_same_rows(
        cleaned_df.select("doc_id", "text").collect(),
        brute_force_line_runs(rows, min_chars),
    )


def test_keeps_short_frequent_footer_only_in_first_document(spark):
    bodies = [
        f"{generate_text(12, n)}\n\nThank you.\nYes\n* * *\nend {n}" for n in range(60)
    ]
    # Repeats within a document and duplicate rows do not increase a line's document frequency.
    bodies[:4] = [f"See you soon\n{body}\nSee you soon" for body in bodies[:4]]
    footers = ["\nSent from my desk\nExample Press", "", ""]
    rows = [(n, body + footers[n % 3]) for n, body in enumerate(bodies)]
    cleaned_df = remove_repeated_runs(documents(spark, [*rows, rows[0]]))
    expected = [rows[0], rows[0], *list(enumerate(bodies))[1:]]
    assert_same_rows(cleaned_df.select("doc_id", "text").collect(), expected)


def test_frequent_run_removal_matches_brute_force(spark, many_partitions):
    rng = random.Random(0)
    phrases = ["a b c", "to be, or not", "版权所有"]
    line_pool = ["", "a", "b c", "- - -", "g" * 30, "h" * 60, *phrases]
    doc_lines = [rng.choices(line_pool, k=rng.randint(1, 20)) for _ in range(150)]
    occurrences_by_run = defaultdict(list)
    for n, lines in enumerate(doc_lines):
        for start, stop in combinations(range(len(lines) + 1), 2):
            occurrences_by_run[tuple(lines[start:stop])].append((n, start))
    removed_positions = set()
    for run, occurrences in occurrences_by_run.items():
        is_boilerplate = len({n for n, _ in occurrences}) >= 5 and set(run) & set(
            phrases
        )
        if is_boilerplate or sum(len(line) + 1 for line in run) >= 50:
            removed_positions.update(
                (n, start + i) for n, start in occurrences[1:] for i in range(len(run))
            )
    docs_df = documents(
        spark, [(n, "\n".join(lines)) for n, lines in enumerate(doc_lines)]
    )
    assert_same_rows(
        remove_repeated_runs(docs_df).select("doc_id", "text").collect(),
        [
            (
                n,
                "\n".join(
                    line
                    for i, line in enumerate(lines)
                    if (n, i) not in removed_positions
                ),
            )
            for n, lines in enumerate(doc_lines)
        ],
    )


def test_handles_edge_case_rows_and_long_duplicate_document(spark):
    passage = f"{generate_text(20, 1)}\nshort"
    long_text = "\n".join(generate_text(12, n) for n in range(20_000))
    rows = [
        (None, f"no id\n{passage}", "x"),
        (1, f"title\n{passage}", "x"),
        (1, f"title\n{passage}", "y"),
        (2, f"before\n{passage}\nafter\nshort", None),
        (3, None, "x"),
        (4, "", "x"),
        (5, long_text, "x"),
        (6, long_text, "x"),
    ]
    docs_df = documents(spark, rows, doc="string").selectExpr("*", "0 AS removed_runs")
    cleaned_df = remove_repeated_runs(docs_df)
    assert "Python" not in get_physical_plan(
        cleaned_df
    ) and "Arrow" not in get_physical_plan(cleaned_df)
    assert_same_rows(
        [
            (*row[:3], [tuple(run) for run in row.removed_runs])
            for row in cleaned_df.collect()
        ],
        [
            (None, "no id", "x", [(1, 2)]),
            (*rows[1], []),
            (*rows[2], []),
            (2, "before\nafter\nshort", None, [(1, 2)]),
            (*rows[4], []),
            (*rows[5], []),
            (*rows[6], []),
            (6, "", "x", [(0, 20_000)]),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
