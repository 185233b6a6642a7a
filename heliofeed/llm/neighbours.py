"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest.

The forest's hyperplanes are built from a bounded sample and broadcast. Tree depth scales with the
table size, so leaves stay small. Vectors are deduplicated, assigned to one leaf per tree, and
range-partitioned into shards by their leaf in the first tree. Each query selects leaves to probe
and is routed through a leaf directory to only the shards containing them, where the rows in those
leaves are reranked by exact cosine similarity.

Intermediate DataFrames with array columns use ``pin``, since Parquet would encode every element.
Those that a join might broadcast use ``store``, so that Spark has size statistics for them.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.llm.forest import ProjectionForest, build_forest, l2_normalize
from heliofeed.llm.frames import concat_ranges, store
from heliofeed.llm.joins import salted_join, left_join_lookup
from heliofeed.session import pin, get_shuffle_partitions

_NUM_TUNING_QUERIES = 200
_SLICE_ROWS = 1024
_QUERIES_PER_TASK = 64
_GROUP_PROBES = 8192


@dataclass(frozen=True)
class IndexTables:
    """Index tables for vectors of a single dimensionality.

    ``points`` holds each distinct ``vector`` with its surrogate key ``point``, minimum ``id``,
    ``leaves`` and ``shard``. ``copies`` holds the remaining ``id`` values of each ``point``, and
    ``directory`` maps each ``leaf`` to the ``shards`` that contain it.
    """

    points: DataFrame
    copies: DataFrame
    directory: DataFrame


@dataclass(frozen=True)
class VectorIndex:
    """Projection forests and their index tables, keyed by vector dimensionality."""

    forests: Mapping[int, ProjectionForest]
    filings: Mapping[int, IndexTables]


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    trees: int = 32,
    leaf_size: int = 32,
    sample_rows: int = 16_384,
    k: int = 5,
    recall: float = 0.97,
    seed: int = 0,
    max_lengths: int = 32,
    shard_bytes: int = 16 << 20,
) -> VectorIndex:
    """Index all valid rows using a forest built from a sample of at most ``sample_rows``.

    The number of leaves to probe is tuned to the minimum that reaches the target ``recall`` for 200
    sampled vectors, measured against their ``k`` true neighbours in the full table. A row is
    invalid if its integer id is null, or if its vector is null, zero, or contains a null or
    non-finite value. Cosine similarity requires vectors of equal length, so each length gets its
    own forest. Having more than ``max_lengths`` distinct lengths raises an error.
    """
    valid_vectors = pin(_select_valid_vectors(vectors, id_column, vector_column))
    forests = {}
    tables_by_dim = {}
    lengths = (
        valid_vectors.select(F.size("vector"))
        .distinct()
        .limit(max_lengths + 1)
        .collect()
    )
    if len(lengths) > max_lengths:
        raise ValueError(
            f"{vector_column} has vectors of more than {max_lengths} lengths"
        )
    for (dimensions,) in lengths or [(1,)]:
        rows = valid_vectors.filter(F.size("vector") == dimensions)
        distinct_vectors = store(_deduplicate_vectors(rows))
        n_points = distinct_vectors.count()
        sample = l2_normalize(
            _sample_vectors(distinct_vectors, sample_rows, dimensions)
        )
        forest = build_forest(sample, n_points, trees, leaf_size, seed)
        n_shards = ceil(n_points * 8 * (dimensions + trees) / shard_bytes)
        tables = tables_by_dim[dimensions] = _build_index_tables(
            rows, distinct_vectors, forest, n_shards
        )
        n_probes = _tune_num_probes(
            forest, tables.points, sample[:_NUM_TUNING_QUERIES], k, recall
        )
        forests[dimensions] = replace(forest, probes=max(n_probes, trees))
    return VectorIndex(forests, tables_by_dim)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exhaustive: bool = False,
    tile_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each query.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. The score is the
    exact cosine similarity in double precision, with ties broken by the smaller id. A query never
    matches its own id, and returns all other vectors of its length if there are fewer than ``k``.
    Invalid queries and queries against an empty index return no rows. Duplicate ids on either side
    are deduplicated, keeping the best score.

    ``exhaustive`` runs a brute-force search, which provides the ground truth for recall. A query
    also falls back to brute force if its probed leaves contain fewer than ``k`` other rows.
    """
    valid_queries = _select_valid_vectors(queries, id_column, vector_column)
    results = []
    for dimensions, forest in index.forests.items():
        tables = index.filings[dimensions]
        pending_queries = _prepare_queries(valid_queries, dimensions)
        candidates = _select_candidate_rows(tables, k)
        if not exhaustive:
            routed_queries = _route_to_shards(forest, tables, pending_queries)
            results.append(
                store(
                    _search_shards(
                        candidates, routed_queries, dimensions, k, tile_bytes
                    )
                )
            )
            counts = (
                results[-1].groupBy("query").agg(F.count_distinct("vec_id").alias("n"))
            )
            pending_queries = store(
                pending_queries.join(counts.filter(F.col("n") >= k), "query", "anti")
            )
        if exhaustive or not pending_queries.isEmpty():
            results.append(
                _search_shards(
                    candidates,
                    _route_to_all_shards(tables, pending_queries),
                    dimensions,
                    k,
                    tile_bytes,
                )
            )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.union, results)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def measure_search_cost(
    index: VectorIndex,
    queries: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Count the shards searched (``n_shards``) and vectors ranked (``n_vectors``) per ``query_id``.

    Queries without candidates are omitted. This enumerates every candidate, so it is intended for
    tuning the tree count and leaf size on a small set of queries.
    """
    valid_queries = _select_valid_vectors(queries, id_column, vector_column)
    matches = []
    for dimensions, forest in index.forests.items():
        tables = index.filings[dimensions]
        routed_queries = _route_to_shards(
            forest, tables, _prepare_queries(valid_queries, dimensions)
        )
        probes = routed_queries.select("id", "shard", F.explode("leaves").alias("leaf"))
        postings = tables.points.selectExpr("point", "shard", "explode(leaves) leaf")
        matches.append(probes.join(postings, ["shard", "leaf"]))
    return (
        reduce(DataFrame.union, matches)
        .groupBy(F.col("id").alias("query_id"))
        .agg(
            F.expr("count(DISTINCT shard) n_shards"),
            F.expr("count(DISTINCT point) n_vectors"),
        )
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    hits = approximate.selectExpr("query_id", "vec_id", "1 AS hit")
    exact_with_hits = exact.join(hits, ["query_id", "vec_id"], "left")
    return exact_with_hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return one row per ``vector``.

    Each has its minimum ``id``, row count ``n_rows``, hash ``draw`` and surrogate key ``point``.
    """
    return (
        rows.groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_rows"))
        .withColumns(
            {"draw": F.xxhash64("vector"), "point": F.monotonically_increasing_id()}
        )
    )


def _find_duplicate_ids(rows: DataFrame, distinct_vectors: DataFrame) -> DataFrame:
    """Return each ``point``'s ids except the minimum, comparing vectors only when hashes match."""
    duplicates = distinct_vectors.filter("n_rows > 1").withColumnsRenamed(
        {"id": "least", "vector": "filed"}
    )
    duplicates = store(duplicates)
    hashed_rows = rows.withColumn("draw", F.xxhash64("vector"))
    candidate_rows = store(
        salted_join(hashed_rows, duplicates, "draw", "n_rows", "id", "semi")
    )
    hash_matches = salted_join(candidate_rows, duplicates, "draw", "n_rows", "id")
    return (
        hash_matches.filter("vector = filed AND id > least")
        .select("point", "id")
        .distinct()
    )


def _sample_vectors(
    distinct_vectors: DataFrame, size: int, dimensions: int
) -> np.ndarray:
    """Sample the vectors with the smallest hashes, in hash order. Spark sorts only the hashes."""
    cutoff = (
        distinct_vectors.select("draw")
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = (
        distinct_vectors.filter(F.col("draw") <= F.lit(cutoff))
        .toArrow()
        .sort_by("draw")
    )
    return _to_matrix(sample["vector"], dimensions)


def _build_index_tables(
    rows: DataFrame,
    distinct_vectors: DataFrame,
    forest: ProjectionForest,
    n_shards: int,
) -> IndexTables:
    """Build the index tables with balanced shards, splitting skewed leaves by vector hash."""
    n_shards = max(n_shards, rows.sparkSession.sparkContext.defaultParallelism)
    vectors_with_leaves = pin(
        _with_leaves(distinct_vectors, forest, ProjectionForest.leaves)
    )
    partitioned = vectors_with_leaves.repartitionByRange(
        n_shards, F.col("leaves")[0], "draw"
    )
    # Storing as a table lets Spark read several small shards per task and prune unused columns.
    points = store(partitioned.withColumn("shard", F.spark_partition_id()))
    leaf_shards = points.select("shard", F.explode("leaves").alias("leaf")).distinct()
    directory = leaf_shards.groupBy("leaf").agg(F.collect_list("shard").alias("shards"))
    return IndexTables(
        points, store(_find_duplicate_ids(rows, distinct_vectors)), store(directory)
    )


def _tune_num_probes(
    forest: ProjectionForest,
    points: DataFrame,
    tuning_queries: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Return how many leaves the tuning queries must probe to reach ``recall`` over all points."""

    def find_batch_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                tuning_queries
                @ l2_normalize(_to_matrix(batch["vector"], tuning_queries.shape[1])).T
            )
            rows = np.argsort(-scores)[:, : k + 1]
            query_indices = np.indices(rows.shape)[0].ravel()
            rows = rows.ravel()
            columns = [
                query_indices,
                scores[query_indices, rows],
                batch["leaves"].take(rows),
            ]
            yield pa.record_batch(columns, ["trial", "score", "leaves"])

    rank = F.row_number().over(
        Window.partitionBy("trial").orderBy(F.desc("score"), "leaves")
    )
    # Skip rank 1, which is the tuning query's own vector.
    ground_truth = (
        points.select("vector", "leaves")
        .mapInArrow(
            find_batch_neighbours, "trial long, score double, leaves array<long>"
        )
        .withColumn("rank", rank)
        .filter(F.col("rank").between(2, k + 1))
        .groupBy("trial")
        .agg(F.collect_list("leaves"))
    )
    probe_counts = [
        n
        for i, leaves in ground_truth.collect()
        for n in forest.probes_to_find(tuning_queries[i], leaves)
    ]
    return ceil(np.quantile(probe_counts or [0], recall))


def _prepare_queries(queries: DataFrame, dimensions: int) -> DataFrame:
    """Deduplicate and repartition queries of one length, adding the surrogate key ``query``.

    Python tasks have a fixed overhead, so only large query sets use more tasks than cores.
    """
    spark = queries.sparkSession
    distinct_queries = queries.filter(F.size("vector") == dimensions).distinct()
    partitioned = distinct_queries.repartition(
        get_shuffle_partitions(spark), "id", "vector"
    )
    keyed_queries = pin(
        partitioned.withColumn("query", F.monotonically_increasing_id())
    )
    n_tasks = max(
        ceil(keyed_queries.count() / _QUERIES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return keyed_queries.coalesce(n_tasks)


def _select_candidate_rows(tables: IndexTables, k: int) -> DataFrame:
    """Return the indexed rows that can appear in a query's top ``k``.

    Duplicate vectors tie on score, so only their ``k + 1`` smallest ids are needed, allowing for
    one to be the query's own id.
    """
    columns = ["shard", "id", "vector", "leaves"]
    id_rank = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    duplicate_ids = tables.copies.withColumn("place", id_rank).filter(
        F.col("place") <= k
    )
    duplicate_rows = duplicate_ids.join(
        tables.points.filter("n_rows > 1").drop("id"), "point"
    )
    return tables.points.select(columns).union(duplicate_rows.select(columns))


def _route_to_shards(
    forest: ProjectionForest, tables: IndexTables, queries: DataFrame
) -> DataFrame:
    """Return one row per query and ``shard`` containing any of its probed ``leaves``.

    A leaf spans many shards, so exploding them in Spark would multiply the probe rows. They are
    regrouped in Arrow instead, in small groups of complete queries.
    """
    query_leaves = store(
        _with_leaves(queries, forest, ProjectionForest.probed_leaves).select(
            "query", "leaves"
        )
    )
    probes = query_leaves.select("query", F.explode("leaves").alias("leaf"))
    probed_directory = store(
        tables.directory.join(probes.groupBy("leaf").count(), "leaf")
    )
    group_size = ceil(_GROUP_PROBES / max(forest.probes, 1))
    return pin(
        salted_join(probes, probed_directory, "leaf", "count", "query")
        .select("query", "leaf", "shards")
        .groupBy(F.expr(f"query div {group_size}").alias("group"))
        .applyInArrow(
            _group_leaves_by_shard, "query long, shard int, leaves array<long>"
        )
        .join(queries, "query")
    )


def _group_leaves_by_shard(probes: pa.Table) -> pa.Table:
    """Regroup ``shards`` per (query, leaf) into ``leaves`` per (query, shard)."""
    exploded = probes.select(["query", "leaf"]).take(
        pc.list_parent_indices(probes["shards"])
    )
    exploded = exploded.append_column("shard", pc.list_flatten(probes["shards"]))
    grouped = exploded.group_by(["query", "shard"], use_threads=False).aggregate(
        [("leaf", "list")]
    )
    return grouped.select(["query", "shard"]).append_column(
        "leaves", grouped["leaf_list"]
    )


def _route_to_all_shards(tables: IndexTables, queries: DataFrame) -> DataFrame:
    """Return one row per query and ``shard``, with null ``leaves`` to request a full scan."""
    max_shard = tables.points.agg(F.max("shard")).first()[0] or 0
    shard = F.explode(F.sequence(F.lit(0), F.lit(max_shard))).alias("shard")
    return queries.select("*", shard, F.lit(None).cast("array<long>").alias("leaves"))


def _search_shards(
    candidates: DataFrame,
    routed_queries: DataFrame,
    dimensions: int,
    k: int,
    tile_bytes: int,
) -> DataFrame:
    """Return the top ``k`` rows per query and shard, batching queries into size-bounded blocks."""
    query_bytes = 8 * (
        dimensions + F.coalesce(F.array_size("leaves"), F.lit(0)).cast("long")
    )
    n_blocks = F.ceil(F.sum(query_bytes) / tile_bytes).alias("n_blocks")
    shard_stats = store(
        routed_queries.groupBy("shard").agg(n_blocks, F.count("*").alias("n_visits"))
    )
    query_blocks = left_join_lookup(
        routed_queries, shard_stats, "shard", "n_visits", "query"
    ).selectExpr(
        "shard",
        "pmod(xxhash64(query), n_blocks) AS block",
        "query",
        "id",
        "vector",
        "leaves",
    )
    tiles = shard_stats.selectExpr(
        "shard AS visited", "explode(sequence(0L, n_blocks - 1)) AS block"
    )
    replicated_shards = candidates.join(tiles, F.expr("shard = visited")).drop(
        "visited"
    )

    def rerank(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _rerank(shard, block, dimensions, k)

    cogrouped = replicated_shards.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        rerank, "query long, query_id long, vec_id long, score double"
    )


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    ).filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('infinity'))"
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().reshape(-1, width)


def _with_leaves(
    rows: DataFrame,
    forest: ProjectionForest,
    select_leaves: Callable[[ProjectionForest, np.ndarray], Sequence],
) -> DataFrame:
    broadcast_forest = rows.sparkSession.sparkContext.broadcast(vars(forest))

    def append_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = ProjectionForest(**broadcast_forest.value)
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                chunk = batch.slice(start, _SLICE_ROWS)
                leaves = select_leaves(
                    forest, l2_normalize(_to_matrix(chunk["vector"], forest.dimensions))
                )
                yield chunk.append_column(
                    "leaves", pa.array(list(leaves), pa.list_(pa.int64()))
                )

    return rows.mapInArrow(
        append_leaves, rows.withColumn("leaves", F.lit(None).cast("array<long>")).schema
    )


def _rerank(shard: pa.Table, block: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return the top ``k`` ids per query in the block, among shard rows in its probed leaves."""
    results = []
    if len(shard) and len(block):
        ids = shard["id"].to_numpy()
        vectors = l2_normalize(_to_matrix(shard["vector"], dimensions))
        lookup_rows = _build_leaf_lookup(
            _to_matrix(shard["leaves"], len(shard["leaves"][0]))
        )
        vectors_f32 = vectors.astype(np.float32)
        n_duplicate_ids = len(ids) - len(np.unique(ids))
        queries = l2_normalize(_to_matrix(block["vector"], dimensions))
        query_keys = zip(block["query"].to_pylist(), block["id"].to_pylist())
        for (query, query_id), vector, probed_leaves in zip(
            query_keys, queries, block["leaves"]
        ):
            rows = (
                lookup_rows(probed_leaves.values.to_numpy())
                if probed_leaves.is_valid
                else np.arange(len(ids))
            )
            # Keep one extra row: a single very long vector would be summed in a different order.
            rows = _prune_candidates(
                vectors_f32,
                rows[ids[rows] != query_id],
                vector,
                k + n_duplicate_ids + 1,
            )
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            scores = np.einsum("nd,d->n", vectors[rows], vector)
            best_scores = {}
            for i in _top_k_indices(scores, ids[rows], k + n_duplicate_ids):
                best_scores.setdefault(ids[rows[i]], scores[i])
                if len(best_scores) == k:
                    break
            results += [
                (query, query_id, *neighbour) for neighbour in best_scores.items()
            ]
    id_fields = dict.fromkeys(("query", "query_id", "vec_id"), pa.int64())
    schema = pa.schema(id_fields | {"score": pa.float64()})
    return (
        pa.table(list(zip(*results)), schema=schema)
        if results
        else schema.empty_table()
    )


def _build_leaf_lookup(leaves: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build an inverted index and return a function mapping leaves to their distinct rows."""
    leaf_ids, sizes = np.unique(leaves, return_counts=True)
    postings = np.argsort(leaves.ravel()) // leaves.shape[1]
    starts = np.cumsum(sizes) - sizes

    def lookup_rows(probed_leaves: np.ndarray) -> np.ndarray:
        positions = np.minimum(
            np.searchsorted(leaf_ids, probed_leaves), len(leaf_ids) - 1
        )
        positions = positions[leaf_ids[positions] == probed_leaves]
        # For a few thousand rows, sorting is several times faster than hash-based np.unique.
        rows = np.sort(postings[concat_ranges(starts[positions], sizes[positions])])
        return rows[np.diff(rows, prepend=-1) > 0]

    return lookup_rows


def _prune_candidates(
    vectors_f32: np.ndarray, rows: np.ndarray, vector: np.ndarray, count: int
) -> np.ndarray:
    """Use float32 scores to drop rows that cannot be in the top ``count`` by exact cosine.

    Each score's rounding error is below ``dimensions + 2`` times machine epsilon. The margin is
    twice that bound because both compared scores are affected.
    """
    if len(rows) <= count:
        return rows
    approx_scores = vectors_f32.take(rows, axis=0) @ vector.astype(np.float32)
    error_bound = (len(vector) + 2) * np.finfo(np.float32).eps
    return rows[
        approx_scores >= np.partition(approx_scores, -count)[-count] - 2 * error_bound
    ]


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Return indices of the top ``count`` scores plus ties, by descending score and then by id."""
    threshold = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
    top_indices = np.flatnonzero(scores >= threshold)
    return top_indices[np.lexsort((ids[top_indices], -scores[top_indices]))]
