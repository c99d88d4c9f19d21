"""Compute subtree totals of a forest using time-forward processing (Chiang et al. 1995).

Nodes are sorted topologically, children before parents, and each task processes them in a single pass. A node pops its
pending messages from a priority queue, then pushes its own totals keyed by its parent. Both Spark's sort and the queue
spill to disk, so a task does not need to hold all its nodes or messages in memory.

The forest is partitioned into shards, which are grouped into tiers so that the parent of a shard's root is in a higher
tier. All shards in a tier are processed in parallel. Messages from their roots are pre-aggregated by parent before the
shuffle, so a node can have any number of children.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semblance.llm.buffers import flatten_bytes, find_equal_runs
from semblance.llm.spilling_queue import SpillingQueue
from semblance.operators.joins import hint_sort_merge
from semblance.session import get_parallelism
from semblance.steps import IntermediateTables

MAX_LEVELS = 1 << 16

_KEY_DTYPE = np.dtype("S18")
_NODES_PER_TASK = 1 << 12


def node_key(level: Column, high: Column, low: Column) -> Column:
    """Build a binary key from a node's level followed by its 128-bit id. Keys sort by descending level."""
    hex_parts = [
        F.lpad(F.hex(MAX_LEVELS - 1 - level), 4, "0"),
        *(F.lpad(F.hex(half), 16, "0") for half in (high, low)),
    ]
    return F.unhex(F.concat(*hex_parts))


def compute_subtree_totals(
    nodes: DataFrame,
    value_cols: Sequence[str],
    subtree_roots: Sequence[DataFrame],
    queue_capacity: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return the nodes with each of ``value_cols`` summed over their subtrees, plus ``n_children``.

    ``nodes`` is a materialized table with a ``tier`` column and ``node_key`` columns for the ``node``, its ``parent``
    and the root of its ``shard``. A node whose parent does not sort after it is a tree root. ``subtree_roots`` holds
    the roots of additional subtrees, with their ``parent`` and precomputed totals.
    """
    total_cols = ["n_children", *value_cols]
    tier_results = []
    nodes = nodes.withColumn("n_children", F.lit(0).cast("long"))
    for tier, num_nodes in sorted(nodes.groupBy("tier").count().collect()):
        tier_nodes = nodes.filter(F.col("tier") == tier)
        if roots := [
            *subtree_roots,
            *(df.filter("node = shard AND node < parent") for df in tier_results),
        ]:
            message_dfs = [
                df.selectExpr("parent AS node", "1 AS n_children", *value_cols)
                for df in roots
            ]
            messages = reduce(DataFrame.union, message_dfs)
            child_totals = messages.groupBy("node").agg(
                F.struct(*(F.sum(name).alias(name) for name in total_cols)).alias(
                    "inbox"
                )
            )
            updated_cols = {
                name: F.col(name) + F.coalesce(f"inbox.{name}", F.lit(0))
                for name in total_cols
            }
            tier_nodes = (
                tier_nodes.join(hint_sort_merge(child_totals), "node", "left")
                .withColumns(updated_cols)
                .select(nodes.columns)
            )
        num_partitions = min(
            -(-num_nodes // _NODES_PER_TASK), get_parallelism(nodes.sparkSession)
        )
        sorted_nodes = tier_nodes.repartition(
            num_partitions, "shard"
        ).sortWithinPartitions("node")
        tier_results.append(
            intermediates.save(
                _propagate_shard_totals(
                    sorted_nodes, total_cols, queue_capacity, intermediates.new_folder()
                )
            )
        )
    return reduce(DataFrame.union, tier_results) if tier_results else nodes


def _propagate_shard_totals(
    nodes: DataFrame, total_cols: list[str], queue_capacity: int, spill_folder: str
) -> DataFrame:
    """Propagate totals to parents within each shard. A child adds 1 to the first column and its totals to the rest."""
    message_dtype = np.dtype(
        [("key", _KEY_DTYPE), ("totals", np.int64, (len(total_cols),))]
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(message_dtype, queue_capacity, spill_folder)
        for batch in batches:
            keys = flatten_bytes(batch["node"])[0].view(_KEY_DTYPE)
            sums = np.column_stack([batch[name].to_numpy() for name in total_cols])
            has_local_parent = pc.not_equal(batch["node"], batch["shard"]).to_numpy(
                zero_copy_only=False
            )
            outgoing = np.ones(len(batch), message_dtype)
            outgoing["key"][has_local_parent] = flatten_bytes(
                batch["parent"].filter(has_local_parent)
            )[0].view(_KEY_DTYPE)
            # Nodes on the same level are independent, so process each level in one vectorized step.
            for start, count in zip(*find_equal_runs(keys.astype("S2"))):
                level = slice(start, start + count)
                incoming = queue.pop_through(keys[level][-1])
                np.add.at(
                    sums[level],
                    np.searchsorted(keys[level], incoming["key"]),
                    incoming["totals"],
                )
                outgoing["totals"][level, 1:] = sums[level, 1:]
                queue.push(outgoing[level][has_local_parent[level]])
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.columns))
                | dict(zip(total_cols, sums.T))
            )

    return nodes.mapInArrow(process_partition, nodes.schema)
