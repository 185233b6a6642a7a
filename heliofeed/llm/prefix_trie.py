"""Build a trie of conversation prefixes to measure savings from prefix caching or packed training.

Each prefix is identified by a chained digest, so no text is shuffled. Each shard maps its distinct
digests to slots with a minimal perfect hash, scatters the counts into flat arrays, and aggregates
them bottom-up through an array of parent slots.

A shard must contain connected components of the trie, but the data can be heavily skewed because
most conversations may share the same opening. Nodes are therefore assigned to tiers by the
logarithm of their conversation count, and the trie is split at tier boundaries. Each component
(``piece``) then has fewer than ``2 ** tier_bits`` branches, regardless of how many conversations
pass through it. Tiers are processed from the leaves up, each propagating its component totals to
the tiers above.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from heliofeed.llm.frames import to_utf8_bytes, store
from heliofeed.llm.mixing import word_count
from heliofeed.llm.perfect_hash import NOT_FOUND, DIGEST_BYTES, PerfectHash
from heliofeed.operators.grouping import join_lookup, with_salt
from heliofeed.session import get_shuffle_partitions

ROOT_DIGEST = bytes(DIGEST_BYTES)

_SENTINEL_DIGEST = b"\xff" * DIGEST_BYTES
_BATCH_ROWS = 1 << 15
_ID_BLOCK_BITS = 12
# Aggregates propagated to a node from its children in lower tiers.
_PROPAGATED_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_COUNT_COLUMNS = ("n_convs", "n_ends", *_PROPAGATED_COLUMNS)
_PREFIX_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("node", "parent"), pa.binary()),
        **dict.fromkeys(("conv_id", "depth", "n_tokens", "n_ends"), pa.int64()),
    }
)
_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("node", "parent"), pa.binary()),
        **dict.fromkeys(
            ("conv_id", "depth", "parent_conv_id", "n_tokens", *_COUNT_COLUMNS),
            pa.int64(),
        ),
        "is_top": pa.bool_(),
    }
)
_END_DIGEST_SCHEMA = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes, stored as two DataFrames.

    ``nodes`` has one row per distinct prefix, and ``ends`` maps each ``conv_id`` to its terminal
    ``node``.

    Each node has ``node`` and ``parent`` digests and a ``depth`` in turns. ``conv_id`` is the
    smallest id among the conversations sharing the prefix and can be used to recover its text;
    ``parent_conv_id`` is the same for its parent. ``n_convs`` counts the conversations sharing the
    prefix, ``n_ends`` those that end at the node, and ``n_children`` its child nodes. ``n_tokens``
    is the size of its last turn. ``n_leaves`` and ``saved_tokens`` (the tokens saved by processing
    each shared turn only once) are summed over the subtree, including the node itself.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    tokens: Column | None = None,
    tier_bits: int = 6,
    shard_rows: int = 500_000,
) -> PrefixTrie:
    """Build a trie of conversations under an empty root, keyed by each turn's role and full text.

    ``tokens`` gives the size of a turn and defaults to its word count. ``conversations`` may supply
    additional ids; a conversation with no turns ends at the root. Each shard holds about
    ``shard_rows`` prefixes, or a single component if the conversations are longer than that.

    Turns are ordered by turn number, nulls first, with ties broken by a digest of role and text. A
    null role or text is treated as empty, a duplicate row counts as an additional turn, and rows
    with a null id are dropped. Other columns are ignored. Empty input produces no nodes.
    """
    conv_id = F.col(id_column).cast("long").alias("conv_id")
    role, text = (to_utf8_bytes(F.col(name)) for name in (role_column, text_column))
    token_count = (
        word_count(F.col(text_column))
        if tokens is None
        else F.coalesce(tokens, F.lit(0))
    )
    hashed_turns = turns.select(
        conv_id,
        F.col(turn_column).alias("turn"),
        F.unhex(F.sha2(F.concat(F.unhex(F.sha2(role, 256)), text), 256)).alias(
            "content"
        ),
        token_count.cast("long").alias("n_tokens"),
    )
    if conversations is not None:
        hashed_turns = hashed_turns.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    prefixes = store(
        hashed_turns.where("conv_id IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "content")
        .drop("turn")
        .mapInArrow(
            lambda rows: _to_record_batches(_iter_prefixes(rows), _PREFIX_SCHEMA),
            from_arrow_schema(_PREFIX_SCHEMA),
        )
    )
    nodes = _build_nodes(prefixes, tier_bits, shard_rows)
    return PrefixTrie(nodes, prefixes.where("n_ends > 0").select("conv_id", "node"))


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the sorted, comma-separated ids that end there.

    SHA-256 cannot be merged from partial results. Ids are concatenated in parallel in blocks of
    bounded size, and each node's blocks are streamed through the hash so that they are never all in
    memory at once.
    """
    digests = (
        trie.ends.groupBy(
            "node", F.shiftright("conv_id", _ID_BLOCK_BITS).alias("block")
        )
        .agg(
            F.expr(
                "concat_ws(',', CAST(sort_array(collect_list(conv_id)) AS array<string>))"
            )
        )
        .repartition("node")
        .sortWithinPartitions("node", "block")
        .drop("block")
        .mapInArrow(
            lambda rows: _to_record_batches(_hash_id_blocks(rows), _END_DIGEST_SCHEMA),
            from_arrow_schema(_END_DIGEST_SCHEMA),
        )
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _build_nodes(prefixes: DataFrame, tier_bits: int, shard_rows: int) -> DataFrame:
    """Build the node table tier by tier, pre-aggregating each node's rows above tier 0."""
    hot_nodes = store(
        prefixes.groupBy("node")
        .agg(
            F.expr(f"(length(bin(count(*))) - 1) DIV {tier_bits} AS tier"),
            F.expr("min(conv_id) AS least"),
        )
        .where("tier > 0")
    )

    def build_tier(rows: DataFrame, n_rows: int) -> DataFrame:
        n_shards = max(
            -(-n_rows // shard_rows), 4 * get_shuffle_partitions(rows.sparkSession)
        )
        sharded = with_salt(rows, "piece", n_shards).drop("piece", "tier")
        return store(
            sharded.groupBy("shard").applyInArrow(
                _build_shard_nodes, from_arrow_schema(_NODE_SCHEMA)
            )
        )

    partitioned = _partition_prefixes(prefixes, hot_nodes)
    zero_totals = dict.fromkeys(_PROPAGATED_COLUMNS, F.lit(0))
    nodes = build_tier(
        partitioned.where("tier = 0").withColumns(zero_totals), prefixes.count()
    )
    for tier, n_nodes in sorted(hot_nodes.groupBy("tier").count().collect()):
        aggregated = (
            partitioned.where(f"tier = {tier}")
            .groupBy("node", "parent", "depth", "piece", "parent_conv_id")
            .agg(
                *(F.min(name).alias(name) for name in ("conv_id", "n_tokens")),
                *(F.sum(name).alias(name) for name in ("n_convs", "n_ends")),
            )
        )
        child_totals = (
            nodes.where("is_top")
            .withColumn("n_children", F.lit(1))
            .groupBy(F.col("parent").alias("node"))
            .agg(*(F.sum(name).alias(name) for name in _PROPAGATED_COLUMNS))
        )
        nodes = nodes.union(
            build_tier(
                aggregated.join(child_totals, "node", "left").fillna(
                    0, _PROPAGATED_COLUMNS
                ),
                n_nodes,
            )
        )
    return nodes.drop("is_top")


def _partition_prefixes(prefixes: DataFrame, hot_nodes: DataFrame) -> DataFrame:
    """Add each prefix's ``tier`` and ``piece``, and ``parent_conv_id`` for parents above tier 0."""
    tiered = join_lookup(prefixes, hot_nodes.drop("least"), "node", "conv_id", "left")
    parents = hot_nodes.selectExpr("node AS parent", "least AS parent_conv_id")
    component_root = F.first("node").over(
        Window.partitionBy("conv_id", "tier").orderBy("depth")
    )
    return (
        join_lookup(tiered.fillna({"tier": 0}), parents, "parent", "conv_id", "left")
        .withColumn("piece", F.xxhash64(component_root))
        .withColumn("n_convs", F.lit(1))
    )


def _build_shard_nodes(rows: pa.Table) -> pa.Table:
    """Aggregate a shard of complete components into one row per node."""
    digests = rows["node"].combine_chunks()
    hash_table = PerfectHash(digests)
    slots = hash_table.slots(digests)

    def aggregate_by_slot(name: str, reducer: np.ufunc, initial: int) -> np.ndarray:
        result = np.full(len(hash_table), initial, np.int64)
        reducer.at(result, slots, rows[name].to_numpy().astype(np.int64))
        return result

    columns = {name: aggregate_by_slot(name, np.add, 0) for name in _COUNT_COLUMNS}
    for name in ("conv_id", "depth", "n_tokens"):
        columns[name] = aggregate_by_slot(name, np.minimum, np.iinfo(np.int64).max)
    slot_to_row = np.empty(len(hash_table), np.int64)
    slot_to_row[slots] = np.arange(len(slots))
    node_keys = rows.select(["node", "parent", "parent_conv_id"]).take(slot_to_row)

    parent_slots = hash_table.slots(
        node_keys["parent"].fill_null(_SENTINEL_DIGEST).combine_chunks()
    )
    child_slots = np.flatnonzero(parent_slots != NOT_FOUND)
    columns["n_children"] += np.bincount(
        parent_slots[child_slots], minlength=len(hash_table)
    )
    columns["n_leaves"] += columns["n_children"] == 0
    columns["saved_tokens"] += (columns["n_convs"] - 1) * columns["n_tokens"]
    child_slots = child_slots[np.argsort(-columns["depth"][child_slots])]
    for level in np.split(
        child_slots, np.flatnonzero(np.diff(columns["depth"][child_slots])) + 1
    ):
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(columns[name], parent_slots[level], columns[name][level])

    external_parent_ids = node_keys["parent_conv_id"].fill_null(0).to_numpy()
    parent_ids = np.where(
        parent_slots == NOT_FOUND, external_parent_ids, columns["conv_id"][parent_slots]
    )
    columns["parent_conv_id"] = pa.array(parent_ids, mask=columns["depth"] == 0)
    columns["is_top"] = parent_slots == NOT_FOUND
    return pa.table(
        {"node": node_keys["node"], "parent": node_keys["parent"], **columns},
        schema=_NODE_SCHEMA,
    )


def _iter_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield every prefix, including the empty one, from rows sorted by conversation and turn."""
    for conv_id, turns in groupby(_iter_rows(batches), itemgetter(0)):
        node = ROOT_DIGEST
        parent = None
        depth = 0
        node_tokens = 0
        for _, content, n_tokens in turns:
            if content is not None:
                yield node, parent, conv_id, depth, node_tokens, 0
                child = hashlib.blake2b(
                    node + content, digest_size=DIGEST_BYTES
                ).digest()
                node, parent, depth, node_tokens = child, node, depth + 1, n_tokens
        yield node, parent, conv_id, depth, node_tokens, 1


def _hash_id_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for node, node_blocks in groupby(_iter_rows(batches), itemgetter(0)):
        digest = hashlib.sha256()
        for i, (_, ids) in enumerate(node_blocks):
            digest.update((f",{ids}" if i else ids).encode())
        yield node, digest.hexdigest()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
