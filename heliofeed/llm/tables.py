"""Read corpus input tables, stored as ``<table name>.parquet`` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table such as ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(doc_id) % n_folds == fold``, with the id as a string. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
