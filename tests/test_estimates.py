"""Tests that sketches and samples stay within their stated bounds, compared with exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import isfinite

import pytest
from pyspark.sql import functions as F

from heliofeed.queries import estimates as queries
from heliofeed.reports import estimates
from heliofeed.sources import tables
from tests import rows


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in (
        tables.analyses(spark, data_dir)
        .select("catalog", "speed", "halfAngle")
        .collect()
    ):
        for measure in ("speed", "halfAngle"):
            if row[measure] is not None and isfinite(row[measure]):
                groups[row.catalog, measure].append(row[measure])
    actual = queries.approx_measure_quantiles(spark, data_dir).collect()
    assert Counter((row.catalog, row.measure) for row in actual) == dict.fromkeys(
        groups, 3
    )
    for row in actual:
        group, quantile = groups[row.catalog, row.measure], row.percentile / 100
        assert row.n == len(group) and row.estimate in group
        assert (
            sum(value < row.estimate for value in group)
            <= (quantile + 0.005) * row.n + 1
        )
        assert (
            sum(value <= row.estimate for value in group)
            >= (quantile - 0.005) * row.n - 1
        )


def test_distinct_ejections_per_week_year_and_overall(spark, data_dir):
    ids_by_period = defaultdict(list)
    analyses_df = tables.analyses(spark, data_dir)
    for uploaded_at, cme_id in rows.values(
        analyses_df, "uploaded_at", "associatedCMEID"
    ):
        week_start = uploaded_at.date() - timedelta(days=uploaded_at.weekday())
        for period in [
            ("week", str(week_start)),
            ("year", str(week_start.year)),
            ("all", "all"),
        ]:
            if cme_id:
                ids_by_period[period].append(cme_id)
    expected = sorted(
        (*period, len(cme_ids), len(set(cme_ids)))
        for period, cme_ids in ids_by_period.items()
    )
    result_df = queries.approx_distinct_ejections(spark, data_dir)
    assert rows.values(result_df, *result_df.columns) == expected


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    analyses_df = spark.range(300_000).selectExpr(
        "'EJ-' || id AS associatedCMEID",
        "TIMESTAMP_NTZ '2024-01-01' + id % 14 * INTERVAL 1 DAY AS uploaded_at",
    )
    baseline_counts, counts_with_duplicates = (
        rows.values(
            estimates.estimate_distinct_ejections(estimates.weekly_sketches(df)),
            "period",
            "est_ejections",
        )
        for df in (
            analyses_df.coalesce(1),
            analyses_df.union(analyses_df).repartition(7),
        )
    )
    assert baseline_counts == counts_with_duplicates
    assert [count for _, count in baseline_counts] == pytest.approx(
        [300_000, 150_000, 150_000, 300_000], rel=0.05
    )


def assert_frequent_time_estimates(analyses_df) -> None:
    exact_counts = dict(analyses_df.groupBy("time21_5").count().dropna().collect())
    total = sum(exact_counts.values())
    estimates_by_time = {
        row.time21_5: row
        for row in estimates.find_hot_event_times(analyses_df).collect()
    }
    assert {
        event_time
        for event_time, count in exact_counts.items()
        if count > 0.001 * total
    } <= set(estimates_by_time)
    for event_time, row in estimates_by_time.items():
        assert row.total_rows == total and exact_counts[event_time] >= 0.0005 * total
        assert abs(row.est_rows - exact_counts[event_time]) <= 0.0005 * total


def test_hot_event_times_in_archive_are_within_error_bounds(spark, data_dir):
    assert_frequent_time_estimates(tables.analyses(spark, data_dir))


def test_empty_input_has_no_hot_event_times(spark, empty_dir):
    assert queries.approx_hot_event_times(spark, empty_dir).isEmpty()


def test_hot_event_times_when_cardinality_exceeds_sketch_capacity(spark):
    time_expr = """CASE WHEN id < 402 THEN 'early' WHEN id % 3 = 0 THEN 'hot'
        WHEN id % 2100 = 1 THEN 'warm' ELSE string(id) END"""
    assert_frequent_time_estimates(
        spark.range(400_000, numPartitions=12).selectExpr(f"{time_expr} AS time21_5")
    )


def test_review_sample_contains_stored_rows_with_stratum_weights(spark, data_dir):
    stored_df = tables.read_warehouse_export(spark, data_dir)
    stratum_sizes = Counter(rows.values(stored_df, "type_event"))
    sample_df = queries.review_sample(spark, data_dir)
    expected = {
        (event_type, n, n / min(n, 50)): min(n, 50)
        for event_type, n in stratum_sizes.items()
    }
    assert (
        Counter(rows.values(sample_df, "type_event", "stratum_rows", "weight"))
        == expected
    )
    unweighted_df = sample_df.drop("stratum_rows", "weight")
    assert unweighted_df.exceptAll(stored_df.select(unweighted_df.columns)).isEmpty()


def test_stratified_sample_is_deterministic_and_uniform(spark):
    population_df = spark.range(40_000).selectExpr("id", "id % 40 AS stratum")

    def sample_ids(df, seed: int) -> list[int]:
        return rows.values(estimates.stratified_sample(df, "stratum", 50, seed), "id")

    sample = sample_ids(population_df, 7)
    assert sample == sample_ids(
        population_df.repartition(3).sortWithinPartitions(F.desc("id")), 7
    )
    assert sample != sample_ids(population_df, 8)
    assert all(
        150 < count < 250
        for count in Counter(row_id // 4000 for row_id in sample).values()
    )
