"""Sketches and samples: single-pass approximate statistics with known error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.records import has_ejection_id, is_finite
from heliofeed.functions.times import format_date, week_start
from heliofeed.operators.ejections import EJECTION_KEY
from heliofeed.operators.grouping import with_salt
from heliofeed.operators.ranking import top_n_per_group, with_group_size

# The relative rank error of a quantile estimate is at most 1/2000.
QUANTILE_ACCURACY = 2000
# Theta sketches with 2**14 entries are exact up to that count, then average 0.8% error.
DISTINCT_LOG2_ENTRIES = 14
# A frequent-items sketch of this size overcounts by at most 0.022% of the rows.
MAX_TRACKED_TIMES = 10_000
HOT_KEY_FRACTION = 0.00075


def estimate_measure_quantiles(
    analyses: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the finite speeds and half-angles per catalog."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        analyses.unpivot("catalog", ["speed", "halfAngle"], "measure", "value")
        .filter(is_finite("value"))
        .groupBy("catalog", "measure")
        .agg(
            F.expr("count(*) AS n"),
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .selectExpr("*", "posexplode(estimates) AS (at, estimate)")
        .selectExpr(
            "catalog",
            "measure",
            f"array({', '.join(map(str, percentiles))})[at] AS percentile",
            "n",
            "estimate",
        )
    )


def weekly_sketches(analyses: DataFrame) -> DataFrame:
    """Return the row count and a mergeable theta ``sketch`` of ejection IDs per upload week."""
    return (
        analyses.filter(has_ejection_id())
        .groupBy(week_start("uploaded_at").alias("week"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.theta_sketch_agg(EJECTION_KEY, DISTINCT_LOG2_ENTRIES).alias("sketch"),
        )
    )


def estimate_distinct_ejections(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ejections per week, per year and overall, using only the weekly sketches.

    A union retains exactly the smallest hashes, so row order and duplicates do not affect estimates.
    """
    periods_sql = """inline(array(
        struct('week' AS level, monday AS period),
        struct('year' AS level, left(monday, 4) AS period),
        struct('all' AS level, 'all' AS period)))"""
    merged_sketch = F.theta_union_agg("sketch", DISTINCT_LOG2_ENTRIES)
    return (
        sketches.withColumn("monday", format_date("week"))
        .selectExpr("row_count", "sketch", periods_sql)
        .groupBy("level", "period")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.theta_sketch_estimate(merged_sketch).alias("est_ejections"),
        )
    )


def find_hot_event_times(analyses: DataFrame) -> DataFrame:
    """Return time strings found in more than about ``HOT_KEY_FRACTION`` of rows, with estimated counts.

    Per-task sketches are merged in two stages so that no single task reads all of them.
    """
    times_df = analyses.filter("time21_5 IS NOT NULL").selectExpr(
        "time21_5", "spark_partition_id() AS task"
    )
    return (
        with_salt(times_df, spread_by="task")
        .groupBy("shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(time21_5, {MAX_TRACKED_TIMES}) AS sketch"),
            F.expr("count(*) AS total_rows"),
        )
        # Group by a constant: on empty input, a global aggregate fails to combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_TIMES}) AS sketch"),
            F.expr("sum(total_rows) AS total_rows"),
        )
        .selectExpr(
            "total_rows", f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_TIMES}))"
        )
        .filter(f"count > {HOT_KEY_FRACTION} * total_rows")
        .selectExpr("item AS time21_5", "count AS est_rows", "total_rows")
    )


def stratified_sample(
    stored_df: DataFrame, stratum_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, each with a ``weight``: the number of rows it represents.

    Rows are selected by a seeded hash of their ID, so the sample is independent of row order and
    partitioning.
    """
    sample_df = top_n_per_group(
        stored_df, stratum_col, [F.expr(f"xxhash64({seed}L, id)"), F.asc("id")], size
    )
    return with_group_size(
        sample_df.drop("place"), stored_df, stratum_col, "stratum_rows"
    ).withColumn("weight", F.expr(f"stratum_rows / least(stratum_rows, {size})"))
