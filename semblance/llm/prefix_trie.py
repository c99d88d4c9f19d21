"""Conversation prefix trie: finds conversations with common leading turns and the text saved by deduplicating them.

Each distinct prefix of turns is a node. Its key is the XOR of the 128-bit hashes of each turn and its depth
(Zobrist 1970), so keys are running aggregates and prefixes are never materialized. ``time_forward`` computes subtree
totals over shards that are bounded in two ways. A node's tier is the logarithm of its conversation count, so a
connected component within one tier has few branches. Depths are bucketed into bands, so those branches are short.

The band roots form a coarser trie with one turn per band. When conversations span multiple bands, the totals of that
trie are computed first, recursively, so no step has to process the bands sequentially.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from semblance.llm.time_forward import MAX_LEVELS, node_key, compute_subtree_totals
from semblance.operators.joins import broadcast_if_small, lookup, hint_sort_merge
from semblance.operators.ranking import number_rows
from semblance.session import ship_package
from semblance.steps import IntermediateTables, saved

_TOTAL_COLUMNS = ["n_leaves", "saved_tokens"]
_HASH_COLUMNS = ["high", "low"]
_NODE_BYTES = 128
_IDS_PER_BLOCK = 1 << 12
_DIGEST_EXPR = (
    "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32)) AS digest"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Limits on the work per task. These do not affect the result.

    A shard has fewer than ``branches`` leaves and at most ``levels`` levels. A queue spills beyond ``queue_items``.
    """

    branches: int = 64
    levels: int = 1024
    queue_items: int = 1 << 20

    def __post_init__(self):
        if self.branches < 2 or not 2 <= self.levels <= MAX_LEVELS:
            raise ValueError(
                f"a shard needs at least 2 branches, and from 2 to {MAX_LEVELS} levels"
            )


class Trie(NamedTuple):
    """The trie's ``nodes``, plus ``endings``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    endings: DataFrame


def order_turns(conversations: DataFrame) -> DataFrame:
    """Order and hash each conversation's turns, returning ``conv_id``, 1-based ``depth``, ``digest`` and ``n_chars``.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``. Other columns and rows with a null ``conv_id`` are
    ignored. A null ``turn`` sorts first, and a null role or text is treated as empty. Duplicate rows count as separate
    turns, and ties on ``turn`` are broken by role, then text. Texts of any length are hashed before the shuffle, and
    only the texts of tied rows are included in the sort.
    """
    turns = _normalize_conversations(conversations)
    turn_key = F.struct("conv_id", "turn")
    with IntermediateTables(conversations.sparkSession, "turns") as steps:
        ties = steps.save(
            turns.groupBy("conv_id", "turn")
            .count()
            .filter("count > 1")
            .select(turn_key.alias("tie"))
        )
        hashed = turns.join(
            broadcast_if_small(ties, ties.count(), _NODE_BYTES),
            turn_key == F.col("tie"),
            "left",
        ).select(
            "conv_id",
            "turn",
            F.when(F.col("tie").isNotNull(), F.struct("role", "text")).alias("said"),
            F.monotonically_increasing_id().alias("copy"),
            F.expr(_DIGEST_EXPR),
            F.length("text").cast("long").alias("n_chars"),
        )
        numbered = number_rows(
            steps.save(hashed), ["conv_id"], ["turn", "said", "copy"]
        )
        return saved(
            numbered.selectExpr(
                "conv_id", "position + 1 AS depth", "digest", "n_chars"
            ),
            "turns",
        )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> Trie:
    """Build the trie from the output of ``order_turns``. Any additional ``conv_ids`` count as empty conversations.

    A node's members are the conversations that start with its prefix. Each node has ``node`` and ``parent`` keys, plus:

    * ``conv_id``: its smallest member, whose first ``depth`` turns are the prefix (``parent_conv_id`` for the parent);
    * ``n_convs``, ``n_children``, ``n_leaves``: counts of members, children and subtree leaves (including itself);
    * ``saved_tokens``: the subtree sum of each node's last-turn length in code points times ``n_convs - 1``.

    The root has depth 0 and a null parent. Empty input produces no nodes, not even a root.
    """
    ship_package(turns.sparkSession)
    all_ids = turns.select("conv_id")
    if conv_ids is not None:
        all_ids = all_ids.union(conv_ids.select(F.col("conv_id").cast("long")).dropna())
    root_rows = all_ids.distinct().selectExpr(
        "conv_id", "0L AS depth", "X'' AS digest", "0L AS n_chars"
    )
    with IntermediateTables(turns.sparkSession, "trie") as steps:
        paths = steps.save(
            _build_paths(
                root_rows.unionByName(turns.select(root_rows.columns)), sharding
            )
        )
        node_metrics = {
            "n_leaves": F.col("is_leaf").cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("n_chars"),
        }
        nodes = steps.save(
            _build_nodes(paths, sharding, steps)
            .withColumns(node_metrics)
            .drop("is_leaf", "n_chars")
        )
        parents = nodes.filter("n_leaves = 0").selectExpr(
            "node AS parent", "conv_id AS parent_conv_id"
        )
        totals = lookup(
            _with_subtree_totals(nodes, paths, sharding, steps),
            parents,
            "parent",
            _NODE_BYTES,
        )
        result = totals.select(
            "node",
            "parent",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *_TOTAL_COLUMNS,
        )
        return Trie(
            saved(result, "trie-nodes"),
            saved(paths.filter("is_last").select("conv_id", "node"), "trie-endings"),
        )


def with_ending_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the sorted, comma-separated ids of conversations that end there.

    Ids are sorted and serialized in blocks across all tasks. Only the hashing step, which cannot be parallelized, reads
    all of a node's blocks, and it streams them.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        blocks = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_blocks in groupby(blocks, itemgetter(0)):
            digest = sha256()
            for i, (_, ids) in enumerate(node_blocks):
                digest.update((f",{ids}" if i else ids).encode())
            yield node, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch([*zip(*rows)], ["node", "digest"])
            for rows in batched(iter_digests(batches), 1 << 14)
        )

    sorted_endings = trie.endings.repartitionByRange(
        "node", "conv_id"
    ).sortWithinPartitions("node", "conv_id")
    blocks = sorted_endings.withColumn(
        "block", F.expr(f"monotonically_increasing_id() div {_IDS_PER_BLOCK}")
    )
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    blocks = blocks.groupBy("node", "block").agg(
        F.min("conv_id").alias("first"), ids_csv
    )
    sorted_blocks = blocks.repartition("node").sortWithinPartitions("node", "first")
    digests = saved(
        sorted_blocks.mapInArrow(hash_partition, "node binary, digest string"),
        "trie-digests",
    )
    nodes = trie.nodes.join(hint_sort_merge(digests), "node", "left")
    return nodes.withColumn(
        "ends_sha256", F.coalesce("digest", F.lit(sha256().hexdigest()))
    ).drop("digest")


def with_last_turns(
    nodes: DataFrame, turns: DataFrame, conversations: DataFrame
) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn (null at the root) to the trie built from ``turns``.

    Together with the trie's endings, this stores conversations with each shared prefix written once: a conversation is
    the path from the root to its terminal node. Texts are deduplicated before the shuffle, and a skewed text that is
    the last turn of many nodes is spread across several tasks.
    """
    unique_texts = (
        _normalize_conversations(conversations)
        .selectExpr(_DIGEST_EXPR, "role", "text")
        .dropDuplicates(["digest"])
    )
    node_digests = nodes.join(
        hint_sort_merge(turns.select("conv_id", "depth", "digest")),
        ["conv_id", "depth"],
        "left",
    )
    row_bytes = (
        _NODE_BYTES + F.octet_length("role").cast("long") + F.octet_length("text")
    )
    return lookup(
        node_digests, saved(unique_texts, "turn-texts"), "digest", row_bytes
    ).select(*nodes.columns, "role", "text")


def drop_prefix_conversations(
    conversations: DataFrame, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Keep the rows of one conversation per trie leaf, preserving all columns.

    A log that snapshots a chat after every turn stores each prefix as a separate conversation. This drops those
    prefixes and deduplicates identical conversations, keeping the smallest id, so no sequence of turns is lost. Nulls,
    ties, duplicate rows and long texts are handled as in ``order_turns``. Empty input produces empty output.
    """
    nodes = build_trie(order_turns(conversations), sharding=sharding).nodes
    leaf_conv_ids = nodes.filter("n_children = 0").selectExpr(
        "conv_id", "true AS is_kept"
    )
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.struct("*").alias("row")
    )
    return lookup(rows, leaf_conv_ids, "conv_id").filter("is_kept").select("row.*")


def _normalize_conversations(conversations: DataFrame) -> DataFrame:
    content_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    return conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", *content_cols
    )


def _build_paths(turns: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Map each turn, starting at depth 0, to its ``node``, that node's ``parent`` and an ``is_last`` flag.

    Hashes are aggregated within bands and then across them, so no single task processes all of a long conversation.
    """
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "depth", "digest") for half in _HASH_COLUMNS
    }
    turns = turns.withColumns(
        turn_hashes | {"band": F.expr(f"depth div {sharding.levels}")}
    )
    by_conv = Window.partitionBy("conv_id")
    bands = turns.groupBy("conv_id", "band").agg(
        F.max("depth").alias("end"), *(F.bit_xor(h).alias(h) for h in _HASH_COLUMNS)
    )
    prior_xors = (
        F.bit_xor(h)
        .over(by_conv.orderBy("band"))
        .bitwiseXOR(F.col(h))
        .alias(f"{h}_above")
        for h in _HASH_COLUMNS
    )
    bands = bands.select(
        "conv_id", "band", F.max("end").over(by_conv).alias("length"), *prior_xors
    )

    depth = F.col("depth")
    by_band = Window.partitionBy("conv_id", "band").orderBy("depth")
    node_hash = [
        F.bit_xor(half).over(by_band).bitwiseXOR(F.col(f"{half}_above"))
        for half in _HASH_COLUMNS
    ]
    parent_hash = [
        running_xor.bitwiseXOR(F.col(half))
        for running_xor, half in zip(node_hash, _HASH_COLUMNS)
    ]
    return turns.join(hint_sort_merge(bands), ["conv_id", "band"]).select(
        "conv_id",
        "depth",
        "band",
        "n_chars",
        node_key(depth % sharding.levels, *node_hash).alias("node"),
        F.when(depth > 0, node_key((depth - 1) % sharding.levels, *parent_hash)).alias(
            "parent"
        ),
        (depth == F.col("length")).alias("is_last"),
    )


def _build_nodes(
    paths: DataFrame, sharding: ShardingConfig, steps: IntermediateTables
) -> DataFrame:
    """Return one row per node, with its ``tier`` and ``shard`` (the topmost ancestor in the same tier and band)."""
    hot_nodes = (
        paths.groupBy("node").count().filter(F.col("count") >= sharding.branches)
    )
    tiers = steps.save(
        hot_nodes.select(
            "node", F.floor(F.log(float(sharding.branches), "count")).alias("tier")
        )
    )
    tiered = lookup(paths, tiers, "node", _NODE_BYTES).fillna({"tier": 0})
    sharded = tiered.withColumn(
        "shard", F.max("node").over(Window.partitionBy("conv_id", "band", "tier"))
    )
    return sharded.groupBy("node", "parent", "depth", "tier", "shard", "n_chars").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.bool_and("is_last").alias("is_leaf"),
    )


def _with_subtree_totals(
    nodes: DataFrame,
    paths: DataFrame,
    sharding: ShardingConfig,
    steps: IntermediateTables,
) -> DataFrame:
    """Run ``compute_subtree_totals`` across all bands, joining band roots to the coarse trie on smallest member and band."""
    deep_nodes = nodes.filter(F.col("depth") >= sharding.levels)
    carried = []
    if not deep_nodes.isEmpty():
        is_band_root = F.col("depth") % sharding.levels == 0
        band = F.expr(f"depth div {sharding.levels}").alias("depth")
        roots = compute_subtree_totals(
            deep_nodes, _TOTAL_COLUMNS, [], sharding.queue_items, steps
        ).filter(is_band_root)
        coarse_turns = paths.filter(is_band_root).select(
            "conv_id", band, F.col("node").alias("digest"), "n_chars"
        )
        coarse_paths = steps.save(_build_paths(coarse_turns, sharding))
        keys = ["conv_id", "depth"]
        band_totals = hint_sort_merge(roots.select("conv_id", band, *_TOTAL_COLUMNS))
        coarse_nodes = _build_nodes(coarse_paths, sharding, steps).join(
            band_totals, keys, "left"
        )
        totals = _with_subtree_totals(
            steps.save(coarse_nodes.fillna(0, _TOTAL_COLUMNS)),
            coarse_paths,
            sharding,
            steps,
        )
        carried = [
            roots.select("conv_id", band, "parent").join(
                hint_sort_merge(totals.select(*keys, *_TOTAL_COLUMNS)), keys
            )
        ]
    return compute_subtree_totals(
        nodes, _TOTAL_COLUMNS, carried, sharding.queue_items, steps
    )
