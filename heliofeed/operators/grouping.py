"""Aggregations and joins that handle data skew from hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.session import get_shuffle_partitions

BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 1000


def top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, followed by any ``aggregates``.

    The remaining columns break ties, so the result is deterministic across row orders and retries.
    Partial aggregation means that at most one row per key and task is shuffled.
    """
    tiebreak_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    top_row = F.expr(
        f"max(struct({', '.join(f'`{name}`' for name in (*order_by, *tiebreak_cols))})) AS top"
    )
    grouped_df = rows.groupBy(*keys).agg(top_row, *aggregates)
    return grouped_df.selectExpr(
        *(f"`{name}`" if name in keys else f"top.`{name}`" for name in rows.columns),
        *grouped_df.columns[len(keys) + 1 :],
    )


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that are safe to shuffle by ``key`` and those with a hot key.

    A key is hot if it has more than a quarter of a task's share of the rows, or more than
    ``1 / MAX_HOT_KEYS`` of them if that is larger. Hot keys are detected with a bounded top-k
    sketch. The approximation only affects load balancing: all rows of a key end up in exactly one
    of the two DataFrames. Null keys go to the first.
    """
    top_k = min(4 * get_shuffle_partitions(rows.sparkSession), MAX_HOT_KEYS)
    sketch_sql = f"approx_top_k({key}, {top_k}, {10 * top_k})"
    row_count, top_keys = (
        rows.filter(F.isnotnull(key)).selectExpr("count(*)", sketch_sql).first()
    )
    is_hot = F.col(key).isin(
        [value for value, count in top_keys if count * top_k > row_count]
    )
    return rows.filter(~is_hot | F.isnull(key)), rows.filter(is_hot)


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    sorted_by: str | None = None,
) -> DataFrame:
    """Return one row per key with the named aggregates.

    If the rows are already sorted by the keys and then by ``sorted_by``, a window computes the
    aggregates, avoiding the two hash tables of a ``groupBy``. Such input must have no hot keys.
    """
    if sorted_by is None:
        return rows.groupBy(*keys).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
    ordered_window = Window.partitionBy(*keys).orderBy(sorted_by)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_aggs = (
        agg.over(group_window).alias(name) for name, agg in aggregates.items()
    )
    row_number = F.row_number().over(ordered_window).alias("place")
    return (
        rows.select(*keys, *window_aggs, row_number).filter("place = 1").drop("place")
    )


def with_salt(
    rows: DataFrame, spread_by: str, num_buckets: int | None = None
) -> DataFrame:
    """Add the salt column ``shard``, which spreads a key's rows evenly if ``spread_by`` varies."""
    num_buckets = num_buckets or get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn(
        "shard", F.expr(f"CAST(pmod(xxhash64({spread_by}), {num_buckets}) AS int)")
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the row count and JSON-serialised size are within the broadcast limits."""
    row_sizes = rows.limit(BROADCAST_ROWS + 1).selectExpr(
        "octet_length(to_json(struct(*))) AS size"
    )
    row_count, total_bytes = row_sizes.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    return row_count <= BROADCAST_ROWS and total_bytes <= MAX_BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a narrow lookup table without sending a hot key to a single task.

    A small lookup is broadcast; a larger one is joined with :func:`salted_join`. Pass
    ``lookup_rows`` to skip measuring the lookup when its row count is known and its rows are small.
    """
    if fits_broadcast(lookup) if lookup_rows is None else lookup_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, spread_by, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join, replicating lookup rows only for the salts their key uses."""
    salted_df = with_salt(rows, spread_by)
    salted_lookup = salted_df.select(key, "shard").distinct().join(lookup, key)
    return salted_df.join(salted_lookup, [key, "shard"], how).drop("shard")


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row, like a window partitioned by ``key``.

    A window would send all rows of a hot key to one task. Instead, the aggregates are computed in
    parallel and replicated for each salt that the key uses. Rows with a null key are dropped.
    """
    salted_df = with_salt(rows, spread_by)
    grouped_df = salted_df.groupBy(key).agg(
        F.collect_set("shard").alias("shard"), *aggregates
    )
    salted_aggregates = grouped_df.withColumn("shard", F.explode("shard"))
    return salted_df.join(salted_aggregates, [key, "shard"]).drop("shard")
