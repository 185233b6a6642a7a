"""Helpers for building and querying small synthetic test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from heliofeed.session import create_local_df

TEXT_LAYOUT = {"doc_id": "bigint", "text": "string"}


def documents(
    spark: SparkSession, rows: list[tuple], **extra_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and any extra typed columns."""
    return create_local_df(spark, rows, {**TEXT_LAYOUT, **extra_columns}).repartition(3)


def words(count: int, seed: object, alphabet: str = "abcdefghij") -> list[str]:
    """Generate a random word sequence that is very unlikely to collide with another seed's."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(count)]


def generate_text(count: int, seed: object, alphabet: str = "abcdefghij") -> str:
    return " ".join(words(count, seed, alphabet))


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the documents and benchmark tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
