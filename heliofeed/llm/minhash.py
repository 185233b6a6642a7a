"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

Documents are indexed by token, where a token is a (coordinate, value) pair. Two documents form a
candidate pair when they collide on at least ``matches`` tokens. Such a pair must share one of its
rarer tokens, so prefix filtering applies: each document's ``matches - 1`` longest posting lists are
skipped when merging and used only to complete the collision count (Li, Lu and Lu, "Efficient
Merging and Filtering Algorithms for Approximate String Searches", 2008). Candidate pairs are
verified on the full shingle sets.

Groups are never expanded into all pairs. Identical shingle sets are indexed once. Other documents
are first compared with the most central document of their posting lists, which resolves a cluster
of near duplicates in linear time. Lists that still contain unconnected documents are then merged
exhaustively, in tiles of bounded size.

Each step is materialised as a table, so later steps read only the columns they need, with a task
count that scales with its size. Long posting lists and large groups are counted first and salted in
every join to avoid skew.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.frames import (
    to_utf8_bytes,
    broadcast_if_small,
    release_memory,
    store,
    with_computed_columns,
)
from heliofeed.llm.joins import salted_join
from heliofeed.llm.shingles import (
    compute_intersection_sizes,
    build_shingle_sets,
    compute_signature,
)
from heliofeed.operators.components import find_component_roots
from heliofeed.session import pin

_LARGE_TILE_BYTES = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold has too few collisions
    to become a candidate; that probability falls steeply above the threshold. ``tile_rows`` and
    ``tile_shingles`` size the units of work and do not limit which pairs are compared.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 64
    miss_rate: float = 1e-5
    seed: int = 0
    tile_rows: int = 512
    tile_shingles: int = 200_000

    @property
    def matches(self) -> int:
        """The highest collision threshold that stays within ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            sum(probability <= self.miss_rate for probability in binomial_cdf), 1
        )


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with A to Z lower-cased. Documents are linked when the
    Jaccard similarity of their shingle sets is at least ``config.percent``. ``component_id`` is the
    smallest id in the connected component, and ``kept`` marks the document with that id. A text that
    is null or has no words is never linked. Rows that share an id are treated as one document, which
    can be linked through any of their texts. A row with a null id is never linked, has a null
    component and is kept.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("node"),
        to_utf8_bytes(F.col(text_column)).alias("text"),
    )
    signatures = store(_with_signatures(texts, config).drop("text"))
    valid_signatures = signatures.filter("node IS NOT NULL AND n_shingles > 0")
    members = _assign_leader_blocks(
        _select_candidate_sets(valid_signatures, config), config
    )
    block_texts = pin(
        texts.join(broadcast_if_small(members.select("node", "block")), "node")
    )

    leader_probes = members.filter("resembles_leader").selectExpr(
        "leader AS node", "block"
    )
    leader_edges = _verify_candidates(leader_probes, block_texts, members, config)
    labelled = members.join(
        leader_edges.selectExpr("host AS node", "guest AS label"), "node", "left"
    )
    labelled = store(labelled.withColumn("label", F.coalesce("label", "node")))
    remaining_edges = _verify_candidates(
        _find_candidate_blocks(labelled, config), block_texts, members, config
    )

    roots = find_component_roots(
        _link_exact_duplicates(valid_signatures)
        .union(leader_edges)
        .union(remaining_edges),
        "guest",
        "host",
    )
    component_id = F.coalesce("parent", "node")
    return signatures.join(roots, "node", "left").select(
        F.col("node").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that :func:`group_near_duplicates` keeps, with all their columns.

    Rows with a kept id are deduplicated on id and text. All rows with a null id are kept.
    """
    groups = group_near_duplicates(
        docs, config, id_column=id_column, text_column=text_column
    )
    status_by_id = groups.groupBy(id_column).agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_ids = broadcast_if_small(store(status_by_id.filter("NOT kept OR n > 1")))
    same_id = docs[id_column] == affected_ids[id_column]
    duplicate_id_rows = docs.join(affected_ids, same_id & affected_ids["kept"], "semi")
    return docs.join(affected_ids, same_id, "anti").union(
        duplicate_id_rows.dropDuplicates([id_column, text_column])
    )


def _with_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    shingle_words = config.shingle_words
    rng = np.random.default_rng(config.seed)
    multipliers = rng.integers(2**64, size=config.coordinates, dtype=np.uint64) | 1

    def compute_batch_signatures(batch: pa.Array) -> list:
        shingle_sets = build_shingle_sets(batch, shingle_words)
        return [
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            [compute_signature(shingles, multipliers) for shingles in shingle_sets],
        ]

    schema = "n_shingles long, digest binary, tokens array<long>"
    return with_computed_columns(
        texts, F.col("text"), compute_batch_signatures, schema, 4 << 20
    )


def _link_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Link documents with identical shingle sets to the one with the smallest id."""
    representatives = signatures.groupBy("digest").agg(
        F.min("node").alias("guest"), F.count("*").alias("n")
    )
    duplicates = salted_join(
        signatures, store(representatives.filter("n > 1")), "digest", "n", "node"
    )
    return duplicates.selectExpr("guest", "node AS host")


def _select_candidate_sets(
    signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct shingle sets with enough shared tokens to be in a candidate pair.

    ``prefix`` holds the tokens whose posting lists are merged. ``sketch`` holds all shared tokens,
    truncated to 31 bits, for counting collisions.
    """
    token_counts = (
        signatures.selectExpr("explode(tokens) AS token").groupBy("token").count()
    )
    distinct_sets = signatures.groupBy("digest").agg(
        F.min("node").alias("node"),
        *(F.first(c).alias(c) for c in ("n_shingles", "tokens")),
    )
    tokens_by_frequency = F.sort_array(F.collect_set(F.struct("count", "token")))
    postings = distinct_sets.selectExpr(
        "node", "n_shingles", "explode(tokens) AS token"
    )
    return store(
        salted_join(
            postings, store(token_counts.filter("count > 1")), "token", "count", "node"
        )
        .groupBy("node")
        .agg(
            F.max("n_shingles").alias("n_shingles"), tokens_by_frequency.alias("lists")
        )
        .filter(F.size("lists") >= config.matches)
        .selectExpr(
            "node",
            f"greatest(n_shingles, {config.tile_shingles // config.tile_rows}) AS weight",
            f"slice(lists.token, 1, size(lists) - {config.matches - 1}) AS prefix",
            "transform(lists.token, token -> CAST(token & 2147483647 AS int)) AS sketch",
            "aggregate(lists.count, 0D, (total, n) -> total + ln(n)) AS centrality",
        )
    )


def _assign_leader_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each member a ``leader`` and a ``block``.

    The leader is the document that is most often the most central in the member's posting lists. A
    block is a size-bounded subset of one leader's members, so it contains similar documents.
    """
    postings = members.selectExpr("node", "centrality", "explode(prefix) AS token")
    row_count = F.count("*").alias("n")
    token_leaders = postings.groupBy("token").agg(
        F.expr("max(struct(centrality, -node)).col2 AS head"), row_count
    )
    votes = salted_join(postings, store(token_leaders), "token", "n", "node").groupBy(
        "node"
    )
    assigned_members = store(
        members.join(votes.agg(F.mode(-F.col("head"), True).alias("leader")), "node")
    )
    split_counts = assigned_members.groupBy("leader").agg(
        _num_splits(F.sum("weight"), config.tile_shingles), row_count
    )
    leaders = store(
        split_counts.join(
            members.selectExpr("node AS leader", "sketch AS theirs"), "leader"
        )
    )
    num_collisions = F.size(F.array_intersect("sketch", "theirs"))
    return store(
        salted_join(assigned_members, leaders, "leader", "n", "node").select(
            *("node", "weight", "prefix", "sketch", "leader"),
            F.expr("xxhash64(leader, pmod(xxhash64(node), pieces)) AS block"),
            ((num_collisions >= config.matches) & F.expr("node != leader")).alias(
                "resembles_leader"
            ),
        )
    )


def _find_candidate_blocks(labelled: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return, per document, the blocks that contain a candidate match not yet linked to it.

    Documents with the same ``label`` are already linked. In each posting list, only documents
    outside the most frequent label are therefore compared with the others, and lists with a single
    label are skipped. A pair is counted only in the posting list of its rarest shared token.
    """
    postings = labelled.selectExpr(
        "node", "label", "block", "sketch", "posexplode(prefix) AS (position, token)"
    )
    token_stats = store(
        postings.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(F.sum("count").alias("n"), F.expr("max(struct(count, label)) AS main"))
        .filter("n > main.count")
        .select(
            *("token", "n"),
            F.col("main.label").alias("main"),
            _num_splits(F.expr("n - main.count"), config.tile_rows).alias("rows"),
            _num_splits(F.col("n"), config.tile_rows).alias("columns"),
        )
    )
    tiled_postings = salted_join(
        postings, token_stats, "token", "n", "node"
    ).selectExpr(
        *(
            "token",
            "node",
            "label",
            "block",
            "sketch",
            "position",
            "label = main AS is_main",
        ),
        """inline(concat(
            transform(sequence(0, rows - 1), i ->
                struct(i AS row, pmod(block, columns) AS column, false AS is_guest)),
            IF(label = main, array(), transform(sequence(0, columns - 1), j ->
                struct(pmod(xxhash64(node), rows) AS row, j AS column, true AS is_guest)))))""",
    )
    min_collisions = config.matches

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        node, label, block, position, is_main, is_probe, sketch = (
            tile[name].to_numpy()
            for name in (
                "node",
                "label",
                "block",
                "position",
                "is_main",
                "is_guest",
                "sketch",
            )
        )
        probe_idx = np.flatnonzero(is_probe)
        target_idx = np.flatnonzero(~is_probe)
        is_candidate = (label[probe_idx, None] != label[target_idx]) & (
            is_main[target_idx] | (node[probe_idx, None] < node[target_idx])
        )
        if is_candidate.any():
            rarer_tokens = (
                [sketch[i][: position[i]] for i in indices]
                for indices in (probe_idx, target_idx)
            )
            is_candidate &= compute_intersection_sizes(*rarer_tokens) == 0
        if is_candidate.any():
            is_candidate &= (
                compute_intersection_sizes(sketch[probe_idx], sketch[target_idx])
                >= min_collisions
            )
        blocks, target_block_idx = np.unique(block[target_idx], return_inverse=True)
        block_has_candidate = np.zeros((len(probe_idx), len(blocks)), bool)
        rows, columns = np.nonzero(is_candidate)
        block_has_candidate[rows, target_block_idx[columns]] = True
        rows, columns = np.nonzero(block_has_candidate)
        return pa.table({"node": node[probe_idx[rows]], "block": blocks[columns]})

    return tiled_postings.groupBy("token", "row", "column").applyInArrow(
        find_tile_candidates, "node long, block long"
    )


def _verify_candidates(
    probes: DataFrame,
    block_texts: DataFrame,
    members: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Compare each probe with the documents in its candidate blocks by exact Jaccard similarity.

    Returns edges from the probe (``guest``) to the matching target document (``host``). Each tile
    emits only the edges needed to preserve its connected components.
    """
    probes = store(probes.distinct().join(members.select("node", "weight"), "node"))
    num_splits = _num_splits(F.sum("weight"), config.tile_shingles)
    block_stats = store(
        probes.groupBy("block").agg(num_splits, F.count("*").alias("n"))
    )
    probe_texts = salted_join(probes, block_stats, "block", "n", "node").join(
        block_texts.select("node", "text"), "node"
    )
    tiles = probe_texts.selectExpr(
        "block",
        "pmod(xxhash64(node), pieces) AS piece",
        "true AS is_guest",
        "node",
        "text",
    ).union(
        block_texts.join(block_stats, "block").selectExpr(
            "block", "explode(sequence(0, pieces - 1))", "false", "node", "text"
        )
    )
    shingle_words = config.shingle_words
    min_percent = config.percent

    def verify_tile(tile: pa.Table) -> pa.Table:
        node = tile["node"].to_numpy()
        is_probe = tile["is_guest"].to_numpy()
        probe_idx = np.flatnonzero(is_probe)
        target_idx = np.flatnonzero(~is_probe)
        edges = []
        if len(probe_idx) and len(target_idx):
            shingle_sets = build_shingle_sets(
                tile["text"].combine_chunks(), shingle_words
            )
            set_sizes = np.array([len(shingles) for shingles in shingle_sets])
            intersection_sizes = compute_intersection_sizes(
                [shingle_sets[i] for i in probe_idx],
                [shingle_sets[i] for i in target_idx],
            )
            union_sizes = (
                set_sizes[probe_idx, None] + set_sizes[target_idx] - intersection_sizes
            )
            edges = _select_spanning_edges(
                node[probe_idx],
                node[target_idx],
                100 * intersection_sizes >= min_percent * union_sizes.clip(1),
            )
        if tile.nbytes > _LARGE_TILE_BYTES:
            release_memory()
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["guest", "host"]
        )

    return store(
        tiles.groupBy("block", "piece").applyInArrow(
            verify_tile, "guest long, host long"
        )
    )


def _select_spanning_edges(
    probes: np.ndarray, targets: np.ndarray, adjacency: np.ndarray
) -> list[tuple[int, int]]:
    """Return a spanning forest: one edge from each probe to each target component it matches."""
    component_ids = np.arange(len(targets))
    edges = []
    for probe, row in zip(probes.tolist(), adjacency):
        neighbours = np.flatnonzero(row)
        matched_components, first_idx = np.unique(
            component_ids[neighbours], return_index=True
        )
        edges += [(probe, target) for target in targets[neighbours[first_idx]].tolist()]
        if len(matched_components) > 1:
            component_ids[np.isin(component_ids, matched_components)] = (
                matched_components[0]
            )
    return edges


def _num_splits(total_size: Column, split_size: int) -> Column:
    return F.ceil(total_size / split_size).alias("pieces")
