"""Per-group rankings and percentiles that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Log-scale buckets, 64 per power of two, so each holds at most 2**18 distinct 32-bit values.
_LOG_BUCKET_SQL = "IF(value = 0, 0, CAST(signum(value) AS int) * (floor(64 * log2(abs(value))) + 100000))"


def top_n_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, as long as it does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def with_group_size(
    subset_df: DataFrame, full_df: DataFrame, key: str, size_col: str
) -> DataFrame:
    """Add each group's row count in ``full_df`` to a small subset. Null keys form one group."""
    sizes_df = full_df.groupBy(F.col(key).alias("group")).agg(
        F.count("*").alias(size_col)
    )
    return subset_df.join(sizes_df, F.expr(f"{key} <=> group")).drop("group")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute each group's size ``n`` and the linearly interpolated percentiles of ``value``.

    Values are counted per log-scale bucket (``band``). Cumulative counts identify the buckets that
    contain a target rank, and only those buckets are sorted. Values must be finite and keys must
    not be null.
    """
    value_counts_df = (
        df.groupBy(*keys, "value").count().withColumn("band", F.expr(_LOG_BUCKET_SQL))
    )
    group_window = Window.partitionBy(*keys)
    target_ranks = [
        f"{rounding}({fraction}D * (n - 1))"
        for fraction in fractions.values()
        for rounding in ("floor", "ceil")
    ]
    buckets_df = (
        value_counts_df.groupBy(*keys, "band")
        .agg(F.sum("count").alias("size"))
        .withColumn("n", F.sum("size").over(group_window))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("band")) - F.col("size")
        )
        .filter(
            " OR ".join(
                f"{rank} BETWEEN below AND below + size - 1" for rank in target_ranks
            )
        )
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    ranked_df = value_counts_df.join(buckets_df, [*keys, "band"]).withColumn(
        "up_to", F.col("below") + F.sum("count").over(bucket_window)
    )

    def build_percentile(name: str, fraction: float) -> Column:
        rank = f"{fraction}D * (n - 1)"
        low, high = (
            f"min(IF(up_to > {rounding}({rank}), value, NULL))"
            for rounding in ("floor", "ceil")
        )
        return F.expr(f"{low} + ({high} - {low}) * ({rank} - floor({rank})) AS {name}")

    return ranked_df.groupBy(*keys, "n").agg(
        *(build_percentile(*item) for item in fractions.items())
    )
