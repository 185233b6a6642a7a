"""Test the secret scanner against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from heliofeed.llm import queries, secret_scan
from heliofeed.llm.secret_scan import ScanPolicy, scan_secrets
from heliofeed.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, get_physical_plan

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def held(spark, rows: list[tuple]):
    """Build a documents DataFrame from (text, repo, owner) tuples, with IDs starting at 0."""
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return documents(spark, rows_with_ids, repo="string", owner="string")


def summary(doc_id: int, text: str | None) -> tuple:
    spans = sorted(
        (match.start(group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == rule[0] for span in spans) for rule in RULES)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def assert_query_equals_python(spark, data_dir: str) -> None:
    docs = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = [
        (
            *row[:5],
            ",".join(s for s in row.spans.split(",") if not s.startswith("opaque")),
        )
        for row in queries.document_secrets(spark, data_dir).collect()
    ]
    assert any(row[-1] for row in actual)
    assert_same_rows(actual, [summary(*row) for row in docs])


def test_matches_python_reference_on_sample_data(spark, sample_dir):
    assert_query_equals_python(spark, sample_dir)


def test_matches_python_reference_on_fuzzed_and_very_long_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWd",
        "API_key=",
        "apikey: ",
        "ſecret=",
        "toKen=",
        "=",
        ":",
        " ",
        '"',
        "'",
    ]
    fragments += ["AKIA", "Q7W8E9R", "09afbe12", "c0ffee1", "x.Y/z+", "😀", "é", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += [None, "", 'token=secret: "hiddenbythefirst"', "a" * 15, "a" * 16]
    texts += ["AKIA" + "Z" * 13, "AKIA" + "Z" * 14, "f0" * 200_000]
    texts += ["".join(f"😀 {n:020x} " for n in range(20_000))]
    docs_df = documents(spark, list(enumerate(texts))).withColumn(
        "source", F.lit(None).cast("string")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_query_equals_python(spark, str(tmp_path))


def test_rows_with_duplicate_ids_get_separate_spans(spark, tmp_path):
    assignment = "token=ghijklmnopqrstuv"
    access_key = "é AKIA" + "Z7" * 8
    hex_string = "c0ffee" * 3
    rows = [
        (1, assignment, "a"),
        (1, access_key, "a"),
        (1, None, "a"),
        (1, assignment, "a"),
    ]
    rows += [(2, hex_string, "a"), (2, hex_string, "b"), (2, hex_string, None)]
    rows += [(None, assignment, None), (None, hex_string, None), (None, "", None)]
    documents(spark, rows, source="string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_query_equals_python(spark, str(tmp_path))


def test_verdicts_depend_on_distinct_owners_and_repos_not_occurrences(spark):
    locations_by_secret = {
        "tutorialKq83Zx": [("r", "ann"), ("r", "bob"), ("r", None)],
        "templateWv19Hy": [(f"r{n}", "ann") for n in range(4)] + [("r0", "bob")],
        "companyJd72Lp4": [(f"r{n % 50}", "ann") for n in range(900)],
        "forkedMn56Tc8u": [("r", "ann"), ("r", "bob")],
        "your_key_goes_in": [("r", "ann")],
        "zzzzzzzzzzzzzq": [("r", "ann")],
        "90817263544536": [(None, None)],
    }
    rows = [
        (f"token={secret}", *location)
        for secret, locations in locations_by_secret.items()
        for location in locations
    ]
    findings_df = scan_secrets(held(spark, rows), ScanPolicy(example_repos=5))
    assert findings_df.count() == len(rows)
    verdicts_df = findings_df.select(
        "fingerprint", F.struct("n_repos", "n_owners", "verdict")
    ).distinct()
    by_fingerprint = dict(verdicts_df.collect())
    assert [
        tuple(by_fingerprint[hashlib.sha256(secret.encode()).hexdigest()])
        for secret in locations_by_secret
    ] == [
        (3, 3, "example"),
        (5, 2, "example"),
        (50, 1, "live"),
        (2, 2, "shared"),
        *[(1, 1, "inert")] * 3,
    ]


def test_opaque_token_is_reported_only_with_single_owner(spark):
    private_token = "zq_7Kp2Xw9Lm4Rt8Vn3Ys6H"
    shared_token = "zq_1Gh5Jk8Mn2Pq6St9Wx4Z"
    rows = [
        (f"é {private_token}.", "r", "ann"),
        (f"secret: {private_token}", "s", "ann"),
    ]
    rows += [(shared_token, "r", owner) for owner in ("ann", "bob", "cyd")]
    rows += [("AVeryLongIdentifierWithoutDigits", "r", "ann")]
    findings_df = scan_secrets(held(spark, rows)).select(
        "doc_id", "kind", "start", "end", "n_repos"
    )
    assert_same_rows(
        findings_df.collect(), [(0, "opaque", 2, 25, 2), (1, "assign", 8, 31, 2)]
    )


def test_handles_duplicate_rows_null_ids_column_conflicts_and_empty_input(spark):
    first_text = "token=ghijklmnopqrstuv"
    second_text = "a token=ggghhhiiijjj"
    rows = [(1, first_text), (1, first_text), (None, first_text), (None, second_text)]
    conflicting_columns = dict.fromkeys(
        ("repo", "owner", "kind", "row", "found", "end"), F.lit("extra")
    )
    docs_df = documents(spark, rows).withColumns(conflicting_columns)
    assert_same_rows(
        scan_secrets(docs_df).select("doc_id", "start", "end", "entropy").collect(),
        [(1, 6, 22, 4.0), (None, 6, 22, 4.0), (None, 8, 20, 2.0)],
    )
    assert scan_secrets(docs_df.limit(0)).collect() == []


def test_scan_uses_no_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "store", lambda df: df)
    plan = get_physical_plan(scan_secrets(held(spark, [("text", "r", "ann")])))
    assert not re.search("Python|Arrow|Pandas", plan)
