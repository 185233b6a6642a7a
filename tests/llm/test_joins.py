"""Tests that salted joins match a plain join while spreading hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from heliofeed.llm.frames import store
from heliofeed.llm.joins import salted_join
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark, settings, many_partitions):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 500, 7)) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spreads_hot_key_and_matches_plain_join(rows, how):
    counts_df = rows.filter("key < 490").groupBy("key").count()
    lookup_df = store(counts_df.selectExpr("*", "explode(array('a', 'b')) AS value"))
    joined_df = salted_join(rows, lookup_df, "key", "count", "id", how)
    actual = joined_df.select("*", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in actual], rows.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 4


@pytest.mark.parametrize("keys", [["key", "odd"], ["pair"]])
def test_salts_composite_keys_and_struct_keys_with_nulls(rows, keys):
    keyed_df = rows.selectExpr(
        "*", "key % 2 AS odd", "struct(nullif(key, 0) AS a, 1 AS b) AS pair"
    )
    lookup_df = store(keyed_df.groupBy(*keys).count())
    joined_df = salted_join(keyed_df, lookup_df, keys, "count", "id")
    actual = joined_df.select("*", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        keyed_df.join(lookup_df, keys).collect()
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 3


def test_empty_lookup_returns_no_rows(rows):
    lookup_df = store(rows.groupBy("key").count().limit(0))
    assert salted_join(rows, lookup_df, "key", "count", "id").count() == 0
