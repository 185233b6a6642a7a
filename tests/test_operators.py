"""Test the distributed operators against brute-force references, using many partitions."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliofeed.functions.times import list_sundays
from heliofeed.operators import grouping
from heliofeed.operators.batching import extract_analyses
from heliofeed.operators.components import find_component_roots
from heliofeed.operators.curation import curate
from heliofeed.operators.ejections import deduplicate_analyses
from heliofeed.operators.numbering import range_partition_and_sort, with_sequential_ids
from heliofeed.operators.ranking import exact_percentiles
from heliofeed.operators.selection import filter_by_event_day
from heliofeed.operators.sessions import merge_partial_sessions, build_partial_sessions
from heliofeed.operators.versions import build_version_history, with_state_as_of
from heliofeed.queries.steps import surrogate_id
from heliofeed.settings import Selection
from heliofeed.sources import tables
from tests import rows
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

START_TIME = datetime(2024, 3, 9)


def made(spark, schema: dict, records: list[tuple]):
    return rows.make_df(spark, schema, [dict(zip(schema, row)) for row in records])


def test_curation_keeps_fastest_then_widest_complete_record(spark):
    candidates = rows.analyses(
        spark,
        rows.make_analysis(1, speed=900.0, note=None),
        rows.make_analysis(2, speed=800.0, latitude=float("nan")),
        rows.make_analysis(3, speed=700.0, halfAngle=35.0, link="narrower"),
        rows.make_analysis(4, speed=700.0, halfAngle=36.0, link="kept", note="é" * 256),
        rows.make_analysis(
            5, time21_5="2024-1-10T12:5Z", link="other spelling", note=""
        ),
    )
    assert rows.values(
        curate(candidates), "link", "note", "date_event", "time_event"
    ) == [
        ("kept", "é" * 255, "2024-01-10", "12:05:00"),
        ("other spelling", "", "2024-01-10", "12:05:00"),
    ]


def test_curation_does_not_depend_on_row_order(spark, awkward_dir):
    analyses = tables.analyses(spark, awkward_dir)
    shuffled_df = analyses.repartition(5).sortWithinPartitions(F.rand(1))
    assert_same_rows(curate(shuffled_df).collect(), curate(analyses).collect())


@pytest.mark.parametrize("days", [7, 40, 400])
def test_string_prefilter_keeps_all_dates_in_range(spark, days):
    dates = [date(2023, 1, 1) + timedelta(days=n) for n in range(0, 800, 2)]
    formatted_dates = [
        (d, text) for d in dates for text in (f"{d}", f"{d.year}-{d.month}-{d.day}")
    ]
    analyses = [
        rows.make_analysis(n, time21_5=f"{text}T0:0Z")
        for n, (_, text) in enumerate(formatted_dates)
    ]
    end_date = date(2024, 1, 3)
    start_date = end_date - timedelta(days=days)
    expected = [
        n for n, (day, _) in enumerate(formatted_dates) if start_date <= day <= end_date
    ]
    filtered_df = filter_by_event_day(
        rows.analyses(spark, *analyses), start_date, end_date
    )
    assert rows.values(filtered_df, "analysis_id") == expected


@pytest.mark.parametrize("lookback", [0, 3, 7, 15])
@pytest.mark.parametrize("column", ["time21_5", "uploaded_at"])
def test_date_arithmetic_and_join_assign_same_process_dates(spark, lookback, column):
    timestamps = [datetime(2024, 1, 1, 23, 59) + timedelta(days=n) for n in range(21)]
    analyses = rows.analyses(
        spark,
        *(
            rows.make_analysis(n, time21_5=f"{ts:%Y-%m-%dT%H:%MZ}", uploaded_at=ts)
            for n, ts in enumerate(timestamps)
        ),
    )
    run_dates = list_sundays(date(2024, 1, 1), date(2024, 3, 1))
    expected = sorted(
        (n, str(day))
        for n, ts in enumerate(timestamps)
        for day in run_dates
        if 0 <= (day - ts.date()).days <= lookback
    )
    for dates in (None, list(map(str, run_dates))):
        extracted_df = extract_analyses(
            analyses, dates, Selection(lookback_days=lookback), column
        )
        assert rows.values(extracted_df, "analysis_id", "process_date") == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(
    spark, monkeypatch, how
):
    facts = spark.range(300).selectExpr(
        "id", "nullif(IF(id % 3 = 0, 0, id % 20), 7) AS key"
    )
    lookup = spark.range(25).selectExpr("id % 15 AS key", "id AS label")
    monkeypatch.setattr(grouping, "BROADCAST_ROWS", 24)
    joined_df = grouping.join_lookup(facts, lookup, "key", "id", how)
    assert "shard" in joined_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(joined_df.collect(), facts.join(lookup, "key", how).collect())


def test_group_aggregates_distribute_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts = spark.range(3000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS key")
    totals_df = grouping.with_group_aggregates(
        facts, "key", "id", F.count("*").alias("n")
    )
    actual = totals_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.n for row in actual) == {1500: 1500, 1: 1500}
    assert max(Counter(row.task for row in actual).values()) < 1200


def test_split_hot_keys_preserves_all_rows(spark):
    key_expr = "CASE id % 5 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id div 3) END AS key"
    facts = spark.range(5000).selectExpr("id", key_expr)
    regular_df, hot_df = grouping.split_hot_keys(facts, "key")
    assert rows.values(hot_df, "id") == list(range(0, 5000, 5))
    assert rows.values(regular_df, "id") == [n for n in range(5000) if n % 5]
    for predicate, counts in (
        ("id % 5 > 0", [4000, 0]),
        ("key IS NULL", [1000, 0]),
        ("id < 0", [0, 0]),
    ):
        assert [
            df.count() for df in grouping.split_hot_keys(facts.filter(predicate), "key")
        ] == counts


def test_gather_deduplication_matches_default_with_nulls_nan_and_signed_zero(spark):
    speeds = (None, float("nan"), -0.0, 0.0, 700.0)
    records = [
        rows.make_analysis(
            analysis_id, associatedCMEID=cme_id, catalog=catalog, speed=speed
        )
        for analysis_id, cme_id, catalog, speed in product(
            (None, 1, 2), (None, "E"), (None, ""), speeds
        )
    ]
    analyses = rows.analyses(
        spark, *records, *records[::2], rows.make_analysis(3, speed=-0.0)
    )
    columns = "associatedCMEID", "catalog", "speed"
    actual = deduplicate_analyses(analyses, *columns, gather=True).collect()
    expected = deduplicate_analyses(analyses, *columns).collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_sequential_ids_follow_sort_order_across_empty_partitions(spark):
    sorted_df = range_partition_and_sort(spark.range(1000), "id").filter(
        "id NOT BETWEEN 200 AND 599"
    )
    numbered_df = with_sequential_ids(sorted_df, "number", after=2**40)
    expected = list(enumerate([*range(200), *range(600, 1000)], start=2**40 + 1))
    assert rows.values(numbered_df, "number", "id") == expected
    assert (
        rows.values(numbered_df.filter("id >= 990"), "number", "id") == expected[-10:]
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_surrogate_ids_continue_from_max_existing_id(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    analysis_ids = sorted(
        set(rows.values(tables.analyses(spark, data_dir), "analysis_id"))
    )
    max_id = max(rows.values(tables.read_warehouse_export(spark, data_dir), "id"))
    numbered_df = surrogate_id(spark, data_dir)
    assert rows.values(numbered_df, "analysis_id") == analysis_ids
    assert rows.values(numbered_df, "id") == list(
        range(max_id + 1, max_id + 1 + len(analysis_ids))
    )


@pytest.mark.parametrize("change_rate", [0.0, 0.004, 0.5])
def test_version_history_merges_across_partitions(spark, change_rate):
    rng = random.Random(2)
    value = None
    observations = []
    for row_id in range(1200):
        if rng.random() < change_rate:
            value = rng.choice([None, float("nan"), 1.0, 2.0])
        key = "hot" if row_id % 4 else rng.choice(["a", "b", "y", "z"])
        observations.append(
            (key, START_TIME + timedelta(hours=row_id // 50), row_id, value)
        )
    expected = []
    for _, group in groupby(
        sorted(observations, key=lambda row: row[:3]), key=lambda row: row[0]
    ):
        versions = [
            next(run) for _, run in groupby(group, key=lambda row: repr(row[3]))
        ]
        end_times = [row[1] for row in versions[1:]] + [None]
        expected += [
            (*row, n, end)
            for n, (row, end) in enumerate(zip(versions, end_times), start=1)
        ]
    schema = {"key": "string", "at": "timestamp_ntz", "id": "bigint", "value": "double"}
    history_df = build_version_history(
        made(spark, schema, observations), "key", "at", "id", ["value"]
    )
    assert_same_rows(history_df.collect(), expected)


def test_as_of_join_matches_brute_force_and_distributes_hot_key(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    states = {(rng.choice("abh"), rng.randrange(5, 40)): n for n in range(30)}
    probe_rows = [
        ("h", 20, n) if n % 2 else (rng.choice("abc"), rng.randrange(45), n)
        for n in range(900)
    ]

    def get_state(key: str, as_of: int) -> int | None:
        days = [day for state_key, day in states if state_key == key and day <= as_of]
        return states[key, max(days)] if days else None

    joined_df = with_state_as_of(
        made(
            spark,
            {"key": "string", "day": "int", "id": "int"},
            [*probe_rows, ("a", None, -1)],
        ),
        made(
            spark,
            {"key": "string", "day": "int", "state": "int"},
            [(*key_and_day, state) for key_and_day, state in states.items()],
        ),
        "key",
        "day",
        spread_by="id",
    )
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        (key, day, n, get_state(key, day), get_state(key, 99))
        for key, day, n in probe_rows
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row.task for row in actual).values()) < 400


def test_sessionization_matches_sequential_scan(spark):
    rng = random.Random(4)
    events = [
        (
            rng.choice("aab"),
            START_TIME
            + timedelta(hours=rng.randrange(900), microseconds=rng.randrange(2)),
            1.0,
        )
        for _ in range(400)
    ]
    expected = []
    for key in "ab":
        times = sorted(ts for event_key, ts, _ in events if event_key == key)
        boundaries = [
            i
            for i, (a, b) in enumerate(pairwise(times), start=1)
            if b - a > timedelta(hours=6)
        ]
        spans = pairwise([0, *boundaries, len(times)])
        expected += [(key, times[a], times[b - 1], b - a, 1.0, 1.0) for a, b in spans]
    schema = {"key": "string", "at": "timestamp_ntz", "value": "double"}
    partial_sessions = build_partial_sessions(
        made(spark, schema, events), "key", "at", "value", 6
    )
    assert_same_rows(
        merge_partial_sessions(partial_sessions, "key", 6).collect(), expected
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(6)
    groups = {
        "one": [5.0],
        "tied": [2.0] * 50 + [3.0] * 50,
        "signed": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-30, 30) for _ in range(301)
        ],
        "narrow": [1000 + rng.random() for _ in range(500)],
    }
    pairs = [(key, value) for key, group in groups.items() for value in group]
    quantiles = {"low": 0.0, "p50": 0.5, "p99": 0.99, "high": 1.0}
    result_df = exact_percentiles(
        made(spark, {"key": "string", "value": "double"}, pairs), ["key"], quantiles
    )
    expected = [
        (key, len(group), *np.quantile(group, list(quantiles.values())).tolist())
        for key, group in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(8)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled_nodes),
        *((2500, leaf) for leaf in range(2000, 2400)),
        *[(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000), (4000, 4000)],
    ]
    nodes_by_root = {
        0: range(200),
        1000: shuffled_nodes,
        2000: [*range(2000, 2400), 2500],
        3000: [3001, 3002],
    }
    expected = sorted(
        (node, root)
        for root, nodes in nodes_by_root.items()
        for node in nodes
        if node != root
    )
    roots_df = find_component_roots(
        made(spark, {"a": "bigint", "b": "bigint"}, edges), "a", "b"
    )
    assert rows.values(roots_df, "node", "parent") == expected
