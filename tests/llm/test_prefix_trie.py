"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from semblance.llm import jobs, prefix_trie
from semblance.llm.prefix_trie import ShardingConfig
from semblance.llm.spilling_queue import SpillingQueue
from semblance.operators import joins
from semblance.steps import IntermediateTables
from tests.helpers import assert_same_rows, collect_by_key
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_conversations(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one row per trie node by recursively grouping conversations on their next turn."""
    rows = []

    def visit(conv_ids: list[int], depth: int, parent: int | None) -> tuple[int, int]:
        branches = defaultdict(list)
        for conv_id in conv_ids:
            branches[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        ending_digest = sha256(
            ",".join(map(str, branches.pop((), []))).encode()
        ).hexdigest()
        child_stats = [
            visit(branch, depth + 1, conv_ids[0]) for branch in branches.values()
        ]
        node_saved_chars = (
            (len(conv_ids) - 1) * len(conversations[conv_ids[0]][depth - 1][1])
            if depth
            else 0
        )
        num_leaves = sum(n for n, _ in child_stats) or 1
        saved_chars = node_saved_chars + sum(n for _, n in child_stats)
        rows.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(child_stats),
                num_leaves,
                saved_chars,
                ending_digest,
            )
        )
        return num_leaves, saved_chars

    if conversations:
        visit(sorted(conversations), 0, None)
    return rows


def make_branching_rows(
    num_conversations: int, max_turns: int, seed: int = 0
) -> list[tuple]:
    """Generate turn rows for random conversations, most of which extend a prefix of an earlier one."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(num_conversations):
        prefix = (base := rng.choice(conversations))[
            : rng.randint(len(base) // 2, len(base))
        ]
        conversations.append(
            (prefix + ["é" * rng.randint(0, 3) for _ in range(rng.randint(0, 5))])[
                :max_turns
            ]
        )
    ids = rng.sample(range(-50, 10**6), len(conversations))
    return [
        (conv_id, 3 * n, "ab"[n % 2], text)
        for conv_id, texts in zip(ids, conversations)
        for n, text in enumerate(texts)
    ]


def build_comparable_trie(turns, **options):
    trie = prefix_trie.build_trie(prefix_trie.order_turns(turns), **options)
    return prefix_trie.with_ending_digests(trie).drop("node", "parent")


def make_edge_case_rows() -> list[tuple]:
    """Return branching conversations plus nulls, a very long text, tied and duplicate rows, and a null ID."""
    rows = [
        (-100 - i // 2, i % 2, "user", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "a " * 300_000])
    ]
    rows += [
        (-60, None, None, None),
        (-61, 1, "b", "x"),
        (-61, 1, "a", "y"),
        (-61, 1, "a", "y"),
        (-61, None, "", ""),
    ]
    return [*rows, (None, 0, "user", "lost"), *make_branching_rows(120, 7)]


def conversation_prefixes(conversations: dict[int, list]) -> set[tuple]:
    return {
        tuple(turns[:depth])
        for turns in conversations.values()
        for depth in range(len(turns) + 1)
    }


def test_queue_pops_items_up_to_key_across_spills_and_merges(tmp_path):
    rng = np.random.default_rng(0)
    item_dtype = np.dtype([("key", "S3"), ("value", np.int64)])
    queue, pending = SpillingQueue(item_dtype, 40, tmp_path.as_uri()), []
    for step in range(256):
        items = np.zeros(rng.integers(0, 60), item_dtype)
        items["key"] = [
            bytes([rng.integers(step, 256), 0, rng.integers(0, 2)]) for _ in items
        ]
        items["value"] = rng.integers(0, 1000, len(items))
        queue.push(items)
        pending, max_key = pending + items.tolist(), np.bytes_(bytes([step, 0, 1]))
        assert sorted(queue.pop_through(max_key).tolist()) == sorted(
            item for item in pending if item[0] <= max_key
        )
        pending = [item for item in pending if item[0] > max_key]
        assert sum(len(run.head) for run in queue._held + queue._spilled) <= 80
    assert not pending and len(list(tmp_path.iterdir())) > 100


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), ShardingConfig(branches=6, levels=3, queue_items=4)]
)
def test_aggregates_are_independent_of_sharding(spark, sharding):
    rows = make_branching_rows(300, 11)
    result = build_comparable_trie(
        spark.createDataFrame(rows, TURNS_SCHEMA), sharding=sharding
    )
    assert_same_rows(result, reference_trie(reference_conversations(rows)))


def test_shard_size_is_bounded_for_hot_prefix_and_long_conversation(spark):
    rows = [
        (conv_id, turn, "user", str(conv_id * turn))
        for conv_id in range(500)
        for turn in range(3)
    ]
    rows += [(500, turn, "user", "again") for turn in range(500)]
    sharding = ShardingConfig(branches=4, levels=8)
    turns = prefix_trie.order_turns(spark.createDataFrame(rows, TURNS_SCHEMA))
    with IntermediateTables(spark, "shards") as tables:
        nodes = prefix_trie._build_nodes(
            tables.save(prefix_trie._build_paths(turns, sharding)), sharding, tables
        )
        assert nodes.groupBy("shard").count().agg(F.max("count")).first()[0] <= 4 * 8


def test_handles_nulls_ties_and_duplicates_without_broadcast_joins(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "_IDS_PER_BLOCK", 7)
    rows = [
        (i // 2, i % 2, "user", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [
        (20, None, None, None),
        (21, 5, "", ""),
        (22, 0, "ab", "c"),
        (23, 0, "a", "bc"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (24, 1, "b", "x"),
        (24, 1, "a", "z"),
        (24, 1, "a", "y"),
        (24, 1, "a", "y"),
        (24, None, "", ""),
    ]
    rows += [
        (25, turn, role, text)
        for turn, (role, text) in enumerate(
            [("", ""), ("a", "y"), ("a", "y"), ("a", "z")]
        )
    ]
    rows += [
        (i**9 + 99, turn, "user", "same") for i in range(-100, 100) for turn in range(2)
    ]
    extra_columns = [
        F.lit(1).alias(name) for name in [*CONFLICTING_COLUMNS, "tie", "node"]
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).select("*", *extra_columns)
    conv_ids_df = spark.createDataFrame([(30,), (20,), (None,)], "conv_id long")
    assert_same_rows(
        build_comparable_trie(turns, conv_ids=conv_ids_df),
        reference_trie(reference_conversations(rows) | {30: []}),
    )


def test_empty_input_returns_no_rows(spark):
    assert build_comparable_trie(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0
    assert (
        prefix_trie.drop_prefix_conversations(
            spark.createDataFrame([], TURNS_SCHEMA)
        ).count()
        == 0
    )


def test_conversations_can_be_reconstructed_from_trie(spark, large_plans, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    conversations = spark.createDataFrame(
        make_edge_case_rows(), TURNS_SCHEMA
    ).checkpoint()
    expected = reference_conversations(make_edge_case_rows())
    trie = prefix_trie.build_trie(turns := prefix_trie.order_turns(conversations))
    tree = collect_by_key(
        prefix_trie.with_last_turns(trie.nodes, turns, conversations).select(
            "node", "parent", "role", "text"
        )
    )

    def get_path(node: bytes) -> list[tuple[str, str]]:
        parent, role, text = tree[node]
        return [*get_path(parent), (role, text)] if parent else []

    assert {
        conv_id: get_path(node)
        for conv_id, node in collect_by_key(trie.endings).items()
    } == expected
    assert len(tree) == len(conversation_prefixes(expected))


def test_drops_duplicate_and_prefix_conversations_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    conversations = reference_conversations(make_edge_case_rows())
    proper_prefixes = {prefix[:-1] for prefix in conversation_prefixes(conversations)}
    min_id_by_turns = {
        tuple(turns): conv_id
        for conv_id, turns in sorted(conversations.items(), reverse=True)
    }
    expected_ids = {
        conv_id
        for turns, conv_id in min_id_by_turns.items()
        if turns not in proper_prefixes
    }
    extra_columns = {name: F.lit(1) for name in ("row", "is_kept", "digest")}
    result = prefix_trie.drop_prefix_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA)
        .withColumns(extra_columns)
        .checkpoint()
    )
    assert_same_rows(
        result, [(*row, 1, 1, 1) for row in rows if row[0] in expected_ids]
    )
    assert -61 in expected_ids and -60 not in expected_ids


def test_job_builds_trie_from_stored_conversations(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, "conversations.parquet")).to_pylist()
    ]
    assert_same_rows(
        jobs.shared_openings(spark, data_dir),
        reference_trie(reference_conversations(rows)),
    )
