"""Test the pipeline stages in order on a synthetic corpus with a test case for each stage."""

import pyarrow as pa
import pytest

import corpus_pipeline
from heliofeed.llm.frames import ARROW_BATCH_BYTES_KEY, SLICE_BYTES, store
from heliofeed.llm.tables import read_corpus_table
from heliofeed.session import create_local_df
from tests.llm.corpus import documents, generate_text

METADATA_LAYOUT = {
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
    "score": "string",
}
ITEM = generate_text(15, "item")
PASSAGE = generate_text(60, "passage")
LINES = [generate_text(40, f"line {n}") for n in range(12)]
PLANTED_DOCS = {
    1001: f"{generate_text(40, 'a')} zorkwit",
    1002: f"{generate_text(30, 'b')}\n{PASSAGE}",
    1003: f"{PASSAGE}\n{generate_text(30, 'c')}",
    1004: PASSAGE,
    1005: generate_text(200, "d"),
    1006: f"{generate_text(200, 'd')} tail",
    1007: f"{generate_text(30, 'e')} {ITEM.upper()}",
    1008: None,
    1009: "",
    1010: generate_text(100_000, "f"),
    1011: "\n".join(LINES),
    1012: "\n".join(
        f"{line} edited" if n % 4 == 0 else line for n, line in enumerate(LINES)
    ),
    1013: f"{generate_text(200, 'h')} zorkwit",
    1014: generate_text(200, "h"),
    None: generate_text(30, "g"),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: f"{generate_text(30, n)} {'zorkwit' * (n % 4 == 0)}" for n in range(200)
    } | PLANTED_DOCS
    rows = [
        (n, text, None, ["a", None][(n or 0) % 2], 1, "mine")
        for n, text in texts.items()
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    tables = {
        "documents": documents(spark, [*rows, rows[1]], **METADATA_LAYOUT),
        "labels": create_local_df(spark, labels, {"doc_id": "bigint", "toxic": "int"}),
        "benchmark": create_local_df(
            spark, [(1, ITEM)], {"item_id": "bigint", "text": "string"}
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    input_dtypes = docs_df.dtypes
    remaining_ids = {row.doc_id for row in docs_df.collect()}
    removed_ids_by_stage = [
        {*range(0, 200, 4), 1001, 1013},
        {1004},
        {1006, 1012},
        {1007},
    ]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs_df, remaining_ids = (
            store(stage(spark, docs_df, data_dir)),
            remaining_ids - removed_ids,
        )
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.dtypes == input_dtypes and set(rows_by_id) == remaining_ids
    assert docs_df.count() == len(remaining_ids) and {
        row.score for row in rows_by_id.values()
    } == {"mine"}
    assert rows_by_id[1002].text == PLANTED_DOCS[1002]
    assert (rows_by_id[1003].text, rows_by_id[1003].n_chars) == (
        generate_text(30, "c"),
        len(generate_text(30, "c")),
    )

    mix_rows = corpus_pipeline.mix_sources(spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in mix_rows} <= remaining_ids - {1008, 1009}
    assert {row.copy for row in mix_rows} == {1, 2}


def test_empty_corpus_returns_empty_mix(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_arrow_batches_are_small_unless_session_overrides_size(
    spark, data_dir, settings
):
    def measure_max_batch_bytes() -> int:
        corpus_pipeline.drop_toxic(
            spark, read_corpus_table(spark, data_dir, "documents"), data_dir
        )
        texts_df = spark.range(2000, numPartitions=1).selectExpr(
            "repeat(string(id % 10), 10000)"
        )
        batch_sizes_df = texts_df.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n long",
        )
        return max(row.n for row in batch_sizes_df.collect())

    settings({ARROW_BATCH_BYTES_KEY: "64m"})
    assert measure_max_batch_bytes() > 16 * SLICE_BYTES
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    assert measure_max_batch_bytes() < 3 * SLICE_BYTES
