"""Version history (SCD Type 2) and as-of joins that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.operators.grouping import with_salt
from heliofeed.session import pin


def build_version_history(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the rows whose ``tracked_cols`` differ from the previous row for the same key.

    Rows are ordered by ``time_col`` and then by the unique ``tiebreak_col``. Each result row gets a
    1-based ``version`` and ``valid_to``, the time of the next version or null.

    A window partitioned by key alone would sort a hot key in a single task. Instead, the rows are
    range-partitioned evenly and versions are detected within each partition (``slice``). Only a
    partition's first and last keys can span its neighbours, so only those are reconciled afterwards.
    """
    partition_window = Window.partitionBy("slice", key).orderBy(time_col, tiebreak_col)
    changes_df = pin(
        df.repartitionByRange(key, time_col, tiebreak_col)
        .selectExpr(
            "*",
            "spark_partition_id() AS slice",
            f"struct({', '.join(tracked_cols)}) AS state",
        )
        .withColumn("previous", F.lag("state").over(partition_window))
        .filter("NOT state <=> previous")
        .withColumn("place", F.row_number().over(partition_window))
        .withColumn("next_at", F.lead(time_col).over(partition_window))
        .drop("previous")
    )
    # Safe to broadcast: there are at most two boundary rows per partition, whatever the data size.
    return (
        changes_df.join(
            F.broadcast(_resolve_partition_boundaries(changes_df, key, time_col)),
            ["slice", key],
            "left",
        )
        .filter("place > 1 OR continues IS NOT TRUE")
        .selectExpr(
            *df.columns,
            "CAST(place + coalesce(shift, 0) AS int) AS version",
            "coalesce(next_at, later_at) AS valid_to",
        )
    )


def with_state_as_of(
    df: DataFrame, states_df: DataFrame, key: str, date_col: str, spread_by: str
) -> DataFrame:
    """As-of join that adds ``state_then``, the key's latest ``state`` on or before the row's date,
    and ``state_now``, its latest state overall. Each is null if there is no such state.

    ``states_df`` has one row per key and date. ``df`` is aggregated to the same grain, so the
    forward fill is bounded by the number of dates. The results are then replicated to each salt
    value (``shard``) that needs them. Rows with a null key or date are dropped.
    """
    salted_df = with_salt(df, spread_by)
    lookup_keys_df = salted_df.groupBy(key, date_col).agg(
        F.collect_set("shard").alias("shards")
    )
    running_window = Window.partitionBy(key).orderBy(date_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_state = F.last("state", ignorenulls=True)
    as_of_df = (
        lookup_keys_df.join(states_df, [key, date_col], "full")
        .withColumns(
            {
                "state_then": latest_state.over(running_window),
                "state_now": latest_state.over(full_window),
            }
        )
        .select(
            key, date_col, F.explode("shards").alias("shard"), "state_then", "state_now"
        )
    )
    return salted_df.join(as_of_df, [key, date_col, "shard"]).drop("shard")


def _resolve_partition_boundaries(
    changes_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Compute version adjustments for the first and last key of each partition.

    ``continues`` is true if the key's first row has the same state as the preceding version,
    ``shift`` is the offset from ``place`` to the global version number, and ``later_at`` is the
    start time of the key's first version in a later partition.
    """
    boundary_keys_df = (
        changes_df.groupBy("slice")
        .agg(F.expr(f"array_distinct(array(min({key}), max({key}))) AS ends"))
        .selectExpr("slice", f"explode(ends) AS {key}")
    )
    boundary_stats_df = (
        changes_df.join(F.broadcast(boundary_keys_df), ["slice", key])
        .groupBy("slice", key)
        .agg(
            F.expr("count(*) AS changes"),
            F.expr(
                f"min_by(struct(state, {time_col} AS opens_at, next_at), place) AS head"
            ),
            F.expr("max_by(state, place) AS final_state"),
        )
    )
    asc_window = Window.partitionBy(key).orderBy("slice")
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    desc_window = Window.partitionBy(key).orderBy(F.desc("slice"))
    following_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_version_count = F.coalesce(
        F.sum(F.expr("changes - int(continues)")).over(preceding_window), F.lit(0)
    )
    first_version_start = F.expr("IF(continues, head.next_at, head.opens_at)")
    return boundary_stats_df.withColumn(
        "continues",
        F.col("head.state").eqNullSafe(F.lag("final_state").over(asc_window)),
    ).select(
        "slice",
        key,
        "continues",
        (prior_version_count - F.expr("int(continues)")).alias("shift"),
        F.last(first_version_start, ignorenulls=True)
        .over(following_window)
        .alias("later_at"),
    )
