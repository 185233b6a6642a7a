"""Mix data sources to target weights, fitting each budget as a subset-sum problem.

Each source is repeated in full as many times as its target allows. The remaining budget is filled
by stratified sampling: documents are counted by exact length, a bounded knapsack sets the quota for
each length, and a seeded hash selects the documents. Only the counts are gathered into a single
task, never the documents.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.llm.frames import private_name
from heliofeed.llm.joins import left_join_lookup
from heliofeed.llm.knapsack import find_best_exchange
from heliofeed.session import create_local_df, pin

Source = str | None
Weights = Mapping[Source, float] | Sequence[float]

# Number of leading hash bits used to bucket each (source, length) stratum before ranking.
_BUCKET_BITS = 10
_BUDGET_SCHEMA = {
    "source": "string",
    "source_size": "bigint",
    "target": "double",
    "passes": "int",
    "budget": "bigint",
}


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
    max_sources: int = 100_000,
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and the number of ``copies`` to each row.

    Sizes may be in words or tokens. Targets come from :func:`compute_source_targets`, and each
    source's sampled size is as close to its target as the knapsack can get, usually equal after
    rounding. For a given seed, the plan is deterministic regardless of partitioning.

    Null is treated as a separate source. Rows with a null, zero or negative size count as 0 and get
    no copies. Duplicate rows and rows with a null id each count as a separate document. Having more
    than ``max_sources`` sources raises an error, which bounds the totals collected to the driver.
    """
    stratum_col, draw_col, plan_col, count_col = map(
        private_name, ("stratum", "draw", "fitted", "held")
    )
    source = F.col(source_column).cast("string").alias("source")
    size = F.greatest(F.col(size_column).cast("long"), F.lit(0)).alias("size")
    # Rows with the same hash are interchangeable, so any stable tie-breaker works.
    sampling_key = F.struct(
        F.xxhash64(F.lit(seed), id_column).alias("hash"),
        F.monotonically_increasing_id().alias("row"),
    )
    keyed_docs = pin(
        docs.withColumns({stratum_col: F.struct(source, size), draw_col: sampling_key})
    )
    draws = pin(
        keyed_docs.select(
            F.col(stratum_col).alias("stratum"), F.col(draw_col).alias("draw")
        )
    )

    counts = pin(draws.groupBy("stratum").count().select("stratum.*", "count"))
    totals = counts.groupBy("source").agg(F.expr("sum(size * count)"))
    sizes = dict(totals.limit(max_sources + 1).collect())
    if len(sizes) > max_sources:
        raise ValueError(f"{source_column} has more than {max_sources} values")
    quotas = _compute_quotas(
        counts,
        sizes,
        compute_source_targets(sizes, weights, total_share, max_copies),
        seed,
    )

    plan = quotas.join(_find_sampling_cutoffs(draws, quotas), "stratum", "left").select(
        F.col("stratum").alias(stratum_col),
        F.struct("source_size", "target", "passes", "last_draw").alias(plan_col),
        F.col("count").alias(count_col),
    )
    is_sampled = F.coalesce(
        F.col(draw_col) <= F.col(f"{plan_col}.last_draw"), F.lit(False)
    )
    copies = F.when(
        F.col(f"{stratum_col}.size") > 0,
        F.col(f"{plan_col}.passes") + is_sampled.cast("int"),
    )
    return (
        left_join_lookup(keyed_docs, pin(plan), stratum_col, count_col, draw_col)
        .withColumns(
            {name: F.col(plan_col)[name] for name in ("source_size", "target")}
        )
        .withColumn("copies", copies.otherwise(0))
        .drop(stratum_col, draw_col, plan_col)
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the repeats from 1 in ``copy``."""
    return plan.filter("copies > 0").withColumn(
        "copy", F.expr("explode(sequence(1, copies))")
    )


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, total_share: float, max_copies: int
) -> dict[Source, Fraction]:
    """Allocate ``total_share`` of the total size across the sources by weight.

    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed
    among the other sources. If ``weights`` is a mapping, missing sources get weight 0. If it is a
    sequence, it is cycled over the sources in code point order, nulls last.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight_by_source = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    if any(weight < 0 for weight in weight_by_source.values()):
        raise ValueError("weights must not be negative")
    positive_weights = {
        name: Fraction(weight_by_source[name])
        for name in names
        if weight_by_source.get(name)
    }
    targets = dict.fromkeys(names, Fraction(0))
    budget_left = Fraction(total_share) * sum(sizes.values())
    weight_left = sum(positive_weights.values())
    for name in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        targets[name] = min(
            budget_left * positive_weights[name] / weight_left,
            Fraction(max_copies * sizes[name]),
        )
        budget_left = budget_left - targets[name]
        weight_left = weight_left - positive_weights[name]
    return targets


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the document quota per length that brings the total size closest to ``budget``.

    ``lengths`` must be distinct and positive. Regardless of the source's size, quotas start from a
    proportional allocation, which preserves the length distribution. The knapsack then swaps
    documents until no other allocation is closer to the budget.
    """
    quotas = np.zeros(len(lengths), np.int64)
    if budget <= 0:
        return quotas
    order = np.random.default_rng(seed).permutation(len(lengths))
    fraction = budget / int(lengths @ counts)
    carry = 0.0
    for i in order:
        carry += fraction * lengths[i] * counts[i]
        quotas[i] = min(max(round(carry / lengths[i]), 0), counts[i])
        carry -= quotas[i] * lengths[i]
    excess = int(lengths @ quotas) - min(budget, int(lengths @ counts))
    quotas[order] += find_best_exchange(
        lengths[order], quotas[order], (counts - quotas)[order], excess
    )
    return quotas


def _compute_quotas(
    counts: DataFrame,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    seed: int,
) -> DataFrame:
    """Compute each stratum's full ``passes`` and its ``quota`` of documents given an extra copy."""
    budgets = []
    for name, size in sizes.items():
        passes, remainder = divmod(targets[name], max(size, 1))
        budgets.append((name, size, float(targets[name]), passes, round(remainder)))
    budgets = F.broadcast(create_local_df(counts.sparkSession, budgets, _BUDGET_SCHEMA))
    budgeted_counts = counts.join(
        budgets, counts.source.eqNullSafe(budgets.source)
    ).drop(budgets.source)

    def assign_quotas(strata: pa.Table) -> pa.Table:
        strata = strata.sort_by("size")
        lengths = strata["size"].to_numpy()
        doc_counts = strata["count"].to_numpy()
        quota = np.zeros(len(lengths), np.int64)
        budget = strata["budget"][0].as_py()
        quota[lengths > 0] = fit_budget(
            lengths[lengths > 0], doc_counts[lengths > 0], budget, seed
        )
        return strata.append_column("quota", pa.array(quota))

    quotas = budgeted_counts.groupBy("source").applyInArrow(
        assign_quotas, budgeted_counts.withColumn("quota", F.col("count")).schema
    )
    return pin(quotas.withColumn("stratum", F.struct("source", "size")))


def _find_sampling_cutoffs(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the sampling key (``draw``) of the last document within each stratum's quota.

    Cumulative counts per hash bucket locate the cutoff, so only that bucket needs to be ranked.
    """
    bucketed = draws.withColumn("bucket", F.shiftright("draw.hash", 64 - _BUCKET_BITS))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("bucket")
    )
    cutoff_buckets = (
        bucketed.groupBy("stratum", "bucket")
        .count()
        .join(quotas.filter("quota > 0").select("stratum", "quota"), "stratum")
        .withColumn("position", F.col("quota") - cumulative_count + F.col("count"))
        .filter("position BETWEEN 1 AND count")
    )
    rank = F.row_number().over(Window.partitionBy("stratum", "bucket").orderBy("draw"))
    return (
        bucketed.join(cutoff_buckets, ["stratum", "bucket"])
        .withColumn("rank", rank)
        .filter("rank = position")
        .selectExpr("stratum", "draw AS last_draw")
    )
