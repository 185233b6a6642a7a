"""Compute a monthly speed threshold by iterative sigma clipping.

The archive is scanned once and aggregated to counts per month and distinct speed. The retained
speeds always form an interval, and clipping only trims its ends. Each pass over the counts
therefore sends a task just one month's sums and its two tails, and the task clips until it
converges or exhausts a tail.

Sums use integer arithmetic, since a 32-bit float is an integer times a power of two. They are
exact, so neither a huge data-entry error nor row order can cause rounding that moves a speed
across a clipping bound.
"""

import sys
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.functions.records import is_finite
from heliofeed.functions.times import format_month
from heliofeed.operators.ejections import deduplicate_analyses
from heliofeed.operators.grouping import join_lookup
from heliofeed.operators.ranking import top_n_per_group
from heliofeed.operators.selection import with_event_day
from heliofeed.schemas import Schema, to_ddl
from heliofeed.session import pin

# Distinct speeds sent to a task per month, tail and pass. A lower value only adds passes.
TAIL_LENGTH = 1000

# Per-month state after a pass. If it has not converged, the next pass reads speeds in [low, high].
_MONTH_LAYOUT: Schema = {
    "month": "string",
    "kept": "bigint",
    "mean_speed": "double",
    "stddev_speed": "double",
    "low": "double",
    "high": "double",
    "settled": "boolean",
}

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_clipped_baseline(analyses: DataFrame, n_sigma: int = 3) -> DataFrame:
    """Per month, drop speeds more than ``n_sigma`` standard deviations from the mean until
    convergence, and return the final upper bound as the suggested limit.
    """
    dated_analyses = with_event_day(analyses.filter(is_finite("speed")))
    speeds = deduplicate_analyses(
        dated_analyses.withColumn("month", format_month("event_day")), "month", "speed"
    )
    counts = pin(speeds.groupBy("month", F.expr("double(speed) AS speed")).count())

    passes = [_run_clip_pass(counts, n_sigma)]
    while n_unconverged := (unconverged := passes[-1].filter("NOT settled")).count():
        bounds = unconverged.select("month", "low", "high")
        with_bounds = join_lookup(
            counts, bounds, "month", spread_by="speed", lookup_rows=n_unconverged
        )
        passes.append(
            _run_clip_pass(with_bounds.filter("speed BETWEEN low AND high"), n_sigma)
        )

    monthly_counts = counts.groupBy("month").agg(F.expr("sum(count) AS analyses"))
    return monthly_counts.join(
        reduce(DataFrame.union, passes).filter("settled"), "month"
    ).selectExpr(
        "month",
        "analyses",
        "kept",
        "mean_speed",
        "stddev_speed",
        "high AS suggested_limit",
    )


def _run_clip_pass(counts: DataFrame, n_sigma: int) -> DataFrame:
    """Summarize each month as per-exponent sums plus both tails, then sigma-clip the summary."""
    summary = (
        counts.withColumn(
            "exponent", F.expr("coalesce(floor(log2(abs(speed))), 0) - 25")
        )
        .withColumn("mantissa", F.expr("bigint(speed * pow(2, -exponent))"))
        .groupBy("month", "exponent")
        .agg(
            F.expr("'sums' AS part"),
            F.expr("sum(count) AS count"),
            F.expr("sum(CAST(count AS decimal(18)) * mantissa) AS total"),
            F.expr(
                "sum(CAST(count AS decimal(18)) * (mantissa * mantissa)) AS squares"
            ),
        )
    )
    for tail_name, order in (("slowest", F.asc("speed")), ("fastest", F.desc("speed"))):
        tail = top_n_per_group(counts, "month", [order], TAIL_LENGTH)
        tail = tail.selectExpr("month", f"'{tail_name}' AS part", "speed", "count")
        summary = summary.unionByName(tail, allowMissingColumns=True)

    def clip_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(_MONTH_LAYOUT, _sigma_clip_month(group.to_pylist(), n_sigma)))]
        )

    return pin(summary.groupBy("month").applyInArrow(clip_group, to_ddl(_MONTH_LAYOUT)))


def _sigma_clip_month(summary: list[dict], n_sigma: int) -> tuple:
    """Sigma-clip one month until it converges or a bound moves past the available tail."""
    sums, lower_tail, upper_tail = (
        [row for row in summary if row["part"] == part]
        for part in ("sums", "slowest", "fastest")
    )
    n_retained = sum(row["count"] for row in sums)
    total = sum(int(row["total"]) * Fraction(2) ** row["exponent"] for row in sums)
    sum_squares = sum(
        int(row["squares"]) * Fraction(4) ** row["exponent"] for row in sums
    )
    tail_counts = {row["speed"]: row["count"] for row in lower_tail + upper_tail}
    lower_tail_max = max(row["speed"] for row in lower_tail)
    upper_tail_min = min(row["speed"] for row in upper_tail)
    while True:
        mean, stddev, low, high = _compute_clip_stats(
            total / n_retained, sum_squares / n_retained, n_sigma
        )
        state = summary[0]["month"], n_retained, mean, stddev
        if lower_tail_max < upper_tail_min and (
            low > lower_tail_max or high < upper_tail_min
        ):
            return (
                *state,
                max(low, min(tail_counts)),
                min(high, max(tail_counts)),
                False,
            )
        outliers = [speed for speed in tail_counts if not low <= speed <= high]
        if not outliers:
            return *state, low, high, True
        for speed in outliers:
            count = tail_counts.pop(speed)
            n_retained -= count
            total -= count * Fraction(speed)
            sum_squares -= count * Fraction(speed) ** 2


def _compute_clip_stats(
    mean: Fraction, mean_square: Fraction, n_sigma: int
) -> tuple[float, ...]:
    """Return the mean, standard deviation, and inclusive lower and upper clipping bounds."""
    with localcontext(prec=60):
        centre, variance = (
            Decimal(value.numerator) / value.denominator
            for value in (mean, mean_square - mean**2)
        )
        margin = n_sigma * variance.sqrt()
        return tuple(
            map(float, (centre, variance.sqrt(), centre - margin, centre + margin))
        )
