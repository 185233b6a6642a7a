"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate and mix.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is written as Parquet to shared
storage and read back as the next stage's ``docs``, so executor loss recomputes at most one stage.
All stages but the last preserve the input columns, including extra ones. Every stage accepts an
empty table. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed.llm.decontamination import find_contamination
from heliofeed.llm.frames import (
    broadcast_if_small,
    transform_isolated,
    release_unused,
    store,
    limit_arrow_batch_size,
)
from heliofeed.llm.line_runs import remove_repeated_runs
from heliofeed.llm.minhash import drop_near_duplicates, group_near_duplicates
from heliofeed.llm.mixing import plan_mix, explode_copies, word_count
from heliofeed.llm.queries import MIX_SHARE, MIX_WEIGHTS, toxicity_model
from heliofeed.llm.tables import read_corpus_table
from heliofeed.llm.toxicity import score_toxicity
from heliofeed.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic, preserving duplicate rows.

    Null and empty texts score the model's base rate and are kept unless most examples were toxic.
    """
    limit_arrow_batch_size(spark)
    model = toxicity_model(spark, sf_dir)
    return transform_isolated(
        docs, ["text"], lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and update ``n_chars``.

    Documents left blank by the removal are dropped; those that were already null or empty are kept.
    The lowest id keeps a run, null ids sort last, and duplicate rows get the same result.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_changed = F.size("removed_runs") > 0
        deduped_df = remove_repeated_runs(df).filter(
            ~is_changed | F.col("text").rlike(r"\S")
        )
        return deduped_df.withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )

    return transform_isolated(docs, ["doc_id", "text", "n_chars"], deduplicate_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per group of near duplicates: the document with the lowest id.

    After line deduplication, a near duplicate may no longer resemble its original. Documents are
    therefore grouped twice: by their original text in the ``documents`` table, and then by their
    current text. Rows with a null id or no words belong to no group and are kept.
    """
    limit_arrow_batch_size(spark)
    duplicate_ids = broadcast_if_small(
        _find_original_near_duplicate_ids(
            read_corpus_table(spark, sf_dir, "documents"), docs
        )
    )
    release_unused(spark)
    return drop_near_duplicates(
        docs.join(duplicate_ids, docs.doc_id == duplicate_ids.doc_id, "anti")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram of a benchmark item. Null and empty texts are kept.

    Each row is checked independently on its full text, so duplicate rows get the same result.
    """
    limit_arrow_batch_size(spark)
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")

    def decontaminate(df: DataFrame) -> DataFrame:
        return find_contamination(df, benchmark).filter("size(hit_words) = 0")

    return transform_isolated(docs, ["text"], decontaminate)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled ``copy``, with its ``size`` and its source's ``target``.

    Texts without words are dropped, null counts as a separate source, and duplicate rows are
    sampled independently. The added columns overwrite existing columns of the same name.
    """
    sized_df = docs.withColumn("size", word_count(F.col("text")))
    return explode_copies(plan_mix(sized_df, MIX_WEIGHTS, total_share=MIX_SHARE))


def _find_original_near_duplicate_ids(
    originals: DataFrame, docs: DataFrame
) -> DataFrame:
    """Materialize the ids of documents whose original text is a near duplicate of an earlier one."""
    groups = group_near_duplicates(_match_original_docs(originals, docs))
    return store(groups.filter("NOT kept").select("doc_id"))


def _match_original_docs(originals: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the originals that have a document's id and contain its first remaining line."""
    first_line_hash = F.hash(F.substring_index("text", "\n", 1)).alias("line")
    doc_keys = broadcast_if_small(
        store(docs.select(F.col("doc_id").alias("id"), first_line_hash))
    )
    join_condition = (
        r"doc_id = id AND exists(split(text, '\n'), own -> hash(own) = line)"
    )
    return originals.select("doc_id", "text").join(
        doc_keys, F.expr(join_condition), "semi"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("output", help="a Parquet folder that does not exist yet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)
