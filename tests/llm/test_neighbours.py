"""Test the forest-based approximate nearest neighbour search against brute force."""

import re
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from heliofeed.llm import forest as trees
from heliofeed.llm import neighbours
from heliofeed.llm.frames import store
from heliofeed.llm.neighbours import (
    build_index,
    measure_recall,
    find_nearest_neighbours,
    measure_search_cost,
)
from heliofeed.session import create_local_df, pin

VECTOR_LAYOUT = {"vec_id": "bigint", "embedding": "array<double>", "score": "string"}


def table(spark, rows):
    return create_local_df(
        spark, [(*row, "x") for row in rows], VECTOR_LAYOUT
    ).repartition(3)


def test_recall_scores_and_tie_breaking_with_many_duplicate_vectors(spark):
    matrix = np.random.default_rng(0).normal(size=(6000, 24))
    matrix[::3] = matrix[0]
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    index = build_index(vectors_df, sample_rows=2000)
    assert index.forests[24].probes < index.forests[24].offsets.size / 4
    approx_df = find_nearest_neighbours(index, queries_df, tile_bytes=30_000).cache()
    exact_df = find_nearest_neighbours(index, queries_df, exhaustive=True).cache()

    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = []
    for query_id in range(0, 6000, 50):
        order = np.argsort(
            -(normalized * normalized[query_id]).sum(axis=1), kind="stable"
        )
        expected += [
            (query_id, rank, vec_id)
            for rank, vec_id in enumerate(order[order != query_id][:5], 1)
        ]
    assert [row[:3] for row in sorted(exact_df.collect())] == expected
    rows = approx_df.collect()
    assert len(rows) == len(expected) and measure_recall(approx_df, exact_df) >= 0.9
    assert all(
        row.score == pytest.approx(normalized[row.query_id] @ normalized[row.vec_id])
        for row in rows
    )


def test_leaves_stay_small_when_table_is_much_larger_than_sample():
    matrix = trees.l2_normalize(np.random.default_rng(1).normal(size=(32_000, 32)))
    forest = trees.build_forest(
        matrix[:500], len(matrix), trees=4, leaf_size=32, seed=0
    )
    leaves = forest.leaves(matrix)
    assert np.median(np.bincount(leaves.ravel())[leaves]) < 3 * 32
    order = list(forest.search_order(matrix[-1]))
    assert order[:4] == leaves[-1].tolist() and sorted(order) == list(
        range(forest.n_leaves)
    )


def test_query_on_clustered_data_scans_few_shards_and_vectors(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(400, 16)).repeat(20, 0) + 0.05 * rng.normal(
        size=(8000, 16)
    )
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    index = build_index(vectors_df, trees=4, sample_rows=1000, shard_bytes=20_000)
    max_cost = (
        measure_search_cost(index, queries_df)
        .selectExpr("max(n_shards)", "max(n_vectors)")
        .first()
    )
    assert max_cost[0] < index.filings[16].points.select("shard").distinct().count() / 2
    assert max_cost[1] < len(matrix) / 10
    exact_df = find_nearest_neighbours(index, queries_df, exhaustive=True)
    assert measure_recall(find_nearest_neighbours(index, queries_df), exact_df) >= 0.9


def test_falls_back_to_exact_search_when_leaves_have_too_few_rows(spark):
    vectors_df = table(spark, [(n, [1.0, n / 40]) for n in range(40)])
    index = build_index(vectors_df, trees=1, leaf_size=2)
    single_probe_index = replace(
        index, forests={2: replace(index.forests[2], probes=1)}
    )
    result_df = find_nearest_neighbours(
        single_probe_index, vectors_df.filter("vec_id = 0")
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [1, 2, 3, 4, 5]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (2, [1e200, 1e200]), (1, [3.0, 3.0])]
    valid_rows += [(3, [-1.0, 0.0]), (3, [0.0, 1.0])]
    invalid_rows = [
        (4, None),
        (5, [0.0, 0.0]),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, []),
    ]
    invalid_rows += [
        (9, [float("-inf"), 1.0]),
        (10, [1.0, 1.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows + valid_rows[:1])
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 2, pytest.approx(0.5**0.5)),
        (0, 3, 3, 0.0),
    ]


def test_duplicate_vectors_return_lowest_ids_for_any_k(spark):
    rows = [(n, [1.0, -0.0 if n % 2 else 0.0]) for n in range(12)]
    rows += [rows[0], rows[3], (0, [0.0, 1.0]), (20, [0.0, 1.0]), (None, [1.0, 0.0])]
    index = build_index(table(spark, rows), k=1)
    result_df = find_nearest_neighbours(
        index, table(spark, [(2, [2.0, 0.0]), (0, [0.0, 3.0])]), k=7
    )
    assert [
        (row.query_id, row.vec_id, row.score) for row in sorted(result_df.collect())
    ] == [
        (0, 20, 1.0),
        *((0, n, 0.0) for n in range(1, 7)),
        *((2, n, 1.0) for n in (0, 1, 3, 4, 5, 6, 7)),
    ]


def test_search_does_not_sort_shuffle_or_join_on_vector_column(spark, capsys):
    vectors_df = table(spark, [(n, [1.0, float(n % 8)]) for n in range(10)])
    sharded_index = build_index(vectors_df).filings[2]
    neighbours._select_candidate_rows(sharded_index, 5).explain()
    assert not re.search(r"(Sort|Exchange|Join) .*vector", capsys.readouterr().out)
    assert sorted(row.id for row in sharded_index.copies.collect()) == [8, 9]


def test_query_is_routed_once_per_shard_with_matching_leaves(
    spark, monkeypatch, capsys
):
    matrix = np.random.default_rng(3).normal(size=(300, 4))
    index = build_index(
        table(spark, list(enumerate(matrix.tolist()))), trees=3, leaf_size=8
    )
    forest = index.forests[4]
    sharded_index = index.filings[4]
    leaf_shard_pairs = {
        (leaf, row.shard)
        for row in sharded_index.points.collect()
        for leaf in row.leaves
    }
    expected = defaultdict(list)
    for query_id, probed_leaves in enumerate(
        forest.probed_leaves(trees.l2_normalize(matrix[:40]))
    ):
        for leaf, shard in sorted(leaf_shard_pairs):
            if leaf in probed_leaves:
                expected[query_id, shard].append(leaf)

    queries_df = table(
        spark, [*enumerate(matrix[:40].tolist()), (0, matrix[0].tolist()), (1, None)]
    )
    prepared_df = neighbours._prepare_queries(
        neighbours._select_valid_vectors(queries_df, "vec_id", "embedding"), 4
    )
    monkeypatch.setattr(neighbours, "_GROUP_PROBES", 3 * forest.probes)
    for func_name in ("store", "pin"):
        monkeypatch.setattr(neighbours, func_name, lambda df: df)
    routed_df = neighbours._route_to_shards(forest, sharded_index, prepared_df)
    routed_df.explain()
    assert "explode(shards" not in capsys.readouterr().out
    actual = [((row.id, row.shard), sorted(row.leaves)) for row in routed_df.collect()]
    assert sorted(actual) == sorted(expected.items())


def test_leaf_lookup_deduplicates_rows_and_skips_missing_leaves():
    lookup_rows = neighbours._build_leaf_lookup(
        np.array([[1, 7], [1, 8], [3, 7], [4, 9]])
    )
    assert lookup_rows(np.array([7, 0, 1, 5, 12])).tolist() == [0, 1, 2]
    assert lookup_rows(np.array([], np.int64)).tolist() == []


def test_only_final_index_materializes_vectors_with_leaves(spark, monkeypatch):
    stored_dfs = []

    def spy_store(df):
        stored_dfs.append(store(df))
        return stored_dfs[-1]

    monkeypatch.setattr(neighbours, "store", spy_store)
    vectors_df = table(
        spark, [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, None)]
    )
    index = build_index(vectors_df)
    result_df = find_nearest_neighbours(index, vectors_df)
    assert sorted(row[:3] for row in result_df.collect()) == [(0, 1, 1), (1, 1, 0)]
    wide_dfs = [df for df in stored_dfs if {"vector", "leaves"} <= set(df.columns)]
    assert wide_dfs == [index.filings[2].points]


def test_vectors_and_probes_are_not_broadcast_based_on_size_estimates(
    spark, monkeypatch, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "30k"})
    for name, materialize in (("store", store), ("pin", pin)):
        monkeypatch.setattr(
            neighbours,
            name,
            lambda df, materialize=materialize: df.explain() or materialize(df),
        )
    # Spark assumes a computed array has one element, so it estimates this table at a few kilobytes.
    embedding_expr = (
        "transform(sequence(1, 64), n -> sin(n * (id % 300 + 1))) AS embedding"
    )
    vectors_df = spark.range(600).selectExpr("id AS vec_id", embedding_expr)
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id < 300"), k=1
    )
    assert sorted(row[:3] for row in result_df.collect()) == [
        (n, 1, n + 300) for n in range(300)
    ]
    broadcast_scans = re.findall(
        r"BroadcastExchange.*?Scan (\w+) ?\[(.*?)\]", capsys.readouterr().out, re.S
    )
    broadcast_rdd_columns = {
        re.sub(r"#\w+", "", columns)
        for scan_type, columns in broadcast_scans
        if scan_type == "ExistingRDD"
    }
    assert broadcast_rdd_columns <= {"id,vector,query"}


def test_partition_count_scales_with_query_count(spark, settings):
    cores = spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(3 * cores)})
    for num_queries, expected_partitions in (
        (0, cores),
        (10, cores),
        (200 * cores, 3 * cores),
    ):
        queries_df = spark.range(num_queries).selectExpr(
            "id", "array(1D, id) AS vector"
        )
        prepared_df = neighbours._prepare_queries(queries_df.union(queries_df), 2)
        assert (
            prepared_df.count()
            == prepared_df.select("query").distinct().count()
            == num_queries
        )
        assert (
            prepared_df.rdd.getNumPartitions() == expected_partitions or not num_queries
        )


def test_similarities_too_close_for_float32_are_ranked_exactly(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(400, 16))
    matrix[1:100] = matrix[0] + 0.2 * matrix[1] + 1e-8 * rng.normal(size=(99, 16))
    normalized = trees.l2_normalize(matrix)
    candidates = neighbours._prune_candidates(
        normalized.astype(np.float32), np.arange(1, 400), normalized[0], 5
    )
    assert candidates.tolist() == list(range(1, 100))
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0"), exhaustive=True
    )
    expected_ids = np.argsort(-(normalized @ normalized[0]))[1:6]
    assert [row.vec_id for row in sorted(result_df.collect())] == expected_ids.tolist()


def test_vectors_are_matched_within_each_dimensionality(spark):
    rows = [(n, [1.0, float(n)]) for n in range(3)] + [
        (n, [1.0, 2.0, float(n)]) for n in (3, 4)
    ]
    vectors_df = table(spark, rows)
    result_df = find_nearest_neighbours(build_index(vectors_df), vectors_df, k=1)
    assert dict(result_df.select("query_id", "vec_id").collect()) == {
        0: 1,
        1: 2,
        2: 1,
        3: 4,
        4: 3,
    }
    with pytest.raises(ValueError, match="more than 1 lengths"):
        build_index(vectors_df, max_lengths=1)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert find_nearest_neighbours(build_index(empty_df), empty_df).collect() == []
