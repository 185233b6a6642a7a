"""Skew-aware joins that salt hot keys, identified from per-key row counts."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from heliofeed.llm.frames import private_name
from heliofeed.operators.grouping import fits_broadcast
from heliofeed.session import get_shuffle_partitions

SHARES_PER_TASK = 4


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    count_col: str,
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Inner, left or semi join to a materialised lookup whose ``count_col`` holds rows per key.

    The total row count is divided into ``SHARES_PER_TASK`` equal buckets per shuffle partition. A
    key that exceeds one bucket is salted by a hash of ``spread_by``, and its lookup rows are
    replicated for every salt. There are fewer hot keys than buckets, which bounds the size of their
    broadcast. The counts only affect load balancing: the result is the same as a plain join.
    """
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    total_count, max_count = lookup_df.agg(F.sum(count_col), F.max(count_col)).first()
    bucket_size = (total_count or 0) // (
        SHARES_PER_TASK * get_shuffle_partitions(spark)
    ) + 1
    if (max_count or 0) <= bucket_size:
        return df.join(lookup_df, keys, how)

    n_salts_col = private_name("n_parts")
    salt_col = private_name("part")
    n_salts = F.greatest(F.ceil(F.col(count_col) / bucket_size), F.lit(1))
    skewed_df = lookup_df.where(F.col(count_col) > bucket_size).select(
        *keys, n_salts.alias(n_salts_col)
    )
    records = [row.asDict(recursive=True) for row in set(skewed_df.collect())]
    table = pa.Table.from_pylist(records, to_arrow_schema(skewed_df.schema))
    hot_keys_df = spark.createDataFrame(table, skewed_df.schema)
    salt = F.coalesce(F.pmod(F.xxhash64(spread_by), F.col(n_salts_col)), F.lit(0))
    salted_df = (
        df.join(F.broadcast(hot_keys_df), keys, "left")
        .withColumn(salt_col, salt)
        .drop(n_salts_col)
    )
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def left_join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    spread_by: str | Column,
) -> DataFrame:
    """Left join wide rows to a lookup, shuffling them only if it is too large to broadcast."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df.drop(count_col)), key, "left")
    return salted_join(df, lookup_df, key, count_col, spread_by, "left").drop(count_col)
