"""Shuffle join of queries and corpus rows, used when neither side can be broadcast.

A segment is the rows of one cell in one scope. Segments are packed into blocks of bounded size, and an
oversized segment is split across several. The queries that probe a block are salted into enough tiles to
bound their size as well, and each copy of a query lists only that block's cells. A task holds one tile
in memory at a time, regardless of skew in the rows or the queries.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.broadcasts import share
from semblance.functions.arrow import from_pairs, repeat_with_index, to_matrix, to_pairs
from semblance.functions.hashing import bucket
from semblance.neighbors.block import ENTRIES_SCHEMA, Block
from semblance.neighbors.cells import Pairs, segment_visits
from semblance.neighbors.corpus import Corpus
from semblance.neighbors.metrics import Metric
from semblance.neighbors.visits import Visits, list_lengths, chunk_queries
from semblance.operators.joins import NARROW_ROW_BYTES, broadcast_if_small, isin_filter
from semblance.operators.ranking import top_per_group
from semblance.scratch import materialize
from semblance.session import get_parallelism
from semblance.workers import frees_memory

# Number of hash buckets (lanes) used to count segments and assign them to blocks. Segments may share a lane.
_LANES = (1 << 19) - 1
_VISITS_PER_BLOCK_ROW = 2

# Maximum number of task waves. Beyond this, each task processes several tiles sequentially.
_MAX_WAVES = 32


class Placement:
    """A mapping from lanes to blocks, based on lane sizes. Consecutive lanes share a block while it has capacity."""

    def __init__(self, sizes: np.ndarray, block_rows: int):
        self.first_block = np.zeros(len(sizes), np.int32)
        self.block_count = (-(-sizes // block_rows)).astype(np.int32)
        self.total, capacity = 0, 0
        for lane in np.flatnonzero(sizes):
            if sizes[lane] > capacity:
                self.total = self.total + int(self.block_count[lane])
                capacity = block_rows
            self.first_block[lane] = self.total - self.block_count[lane]
            capacity -= sizes[lane]

    def route(self, visits: Pairs) -> Pairs:
        """Map (query, segment) pairs to distinct (query, block) pairs."""
        lanes = visits[1] % len(self.first_block)
        visit, offset = repeat_with_index(self.block_count[lanes])
        return np.divmod(
            np.unique(
                visits[0][visit] * self.total + self.first_block[lanes[visit]] + offset
            ),
            self.total,
        )

    def blocks_of(self, queries: pa.Table, cell_count: int) -> pa.ListArray:
        """Return, for each query, the blocks that contain any of its ``cells`` in any of its ``scopes``."""
        block_lists = []
        for chunk in chunk_queries(
            queries, list_lengths(queries, "cells") * list_lengths(queries, "scopes")
        ):
            visits = segment_visits(
                to_pairs(chunk["cells"]), to_pairs(chunk["scopes"]), cell_count
            )
            block_lists.append(from_pairs(*self.route(visits), len(chunk)))
        return pa.concat_arrays(block_lists)

    def holding(self, segments: Iterable[np.ndarray]) -> set[int]:
        """Return the blocks that contain any of the segments."""
        return {
            block
            for chunk in segments
            for block in self.route((np.zeros_like(chunk), chunk))[1].tolist()
        }


@dataclass(frozen=True)
class TiledCorpus:
    """A corpus of ``neighbor_id``, ``vector``, ``scope`` and ``cell`` rows. A search reads only the probed cells."""

    corpus: Corpus
    cell_count: int
    largest_k: int
    block_rows: int
    metric: Metric

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's ``k`` nearest rows in every block it probes, as ``ENTRIES_SCHEMA``.

        ``queries`` must be materialized and have ``query_no``, ``vector``, ``k``, ``radius``, ``scopes`` and ``cells``.
        """
        spark = queries.sparkSession
        cell_count = self.cell_count
        metric = self.metric
        rows, placement = self._place(self._visited(queries))
        visits = self._route(queries, placement)
        queries_per_block = _count_by(visits.select("block"), placement.total)
        tile_count = -(-queries_per_block // (_VISITS_PER_BLOCK_ROW * self.block_rows))
        tiles = _ranges(spark, "block", np.cumsum(tile_count) - tile_count, tile_count)
        query_tile = F.col("first") + bucket(F.col("count"), "query_no")
        all_tiles = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
        visits = self._with_own_cells(visits, rows, placement.total)
        tiled_queries = visits.join(tiles, "block").select(
            *visits.columns, query_tile.alias("tile")
        )
        # Queries and rows may derive from the same DataFrame, and cogroup rejects a column shared by both sides.
        aliased_vector = F.col("vector").alias("vector")
        tiled_rows = rows.join(tiles, "block").select(
            "neighbor_id", aliased_vector, "segment", all_tiles.alias("tile")
        )

        @frees_memory
        def search_tile(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
            ids = corpus_table["neighbor_id"].to_numpy()
            segments = corpus_table["segment"].to_numpy()
            block = Block(
                ids,
                to_matrix(corpus_table["vector"]),
                segments,
                metric,
                len(query_table),
            )
            entries = []
            for chunk in chunk_queries(query_table, list_lengths(query_table, "cells")):
                k = chunk["k"].to_numpy()
                radius = chunk["radius"].to_numpy()
                chunk_visits = Visits(
                    to_pairs(chunk["cells"]), to_pairs(chunk["scopes"]), cell_count, k
                )
                matches = block.search(
                    to_matrix(chunk["vector"]), k, chunk_visits, radius
                )
                entries.append(matches.entries(chunk["query_no"].to_numpy(), k))
            return pa.concat_tables(entries)

        task_count = self._tasks(spark, int(tile_count.sum()))
        left, right = (
            side.repartitionById(task_count, "tile").groupBy("tile")
            for side in (tiled_queries, tiled_rows)
        )
        return left.cogroup(right).applyInArrow(search_tile, ENTRIES_SCHEMA)

    @staticmethod
    def _tasks(spark: SparkSession, work_units: int) -> int:
        return max(1, min(work_units, _MAX_WAVES * get_parallelism(spark)))

    def _visited(self, queries: DataFrame) -> np.ndarray:
        return np.flatnonzero(
            _count_by(queries.select(F.explode("cells")), self.cell_count)
        )

    def _place(self, cells: np.ndarray | None) -> tuple[DataFrame, Placement]:
        """Return the rows of ``cells`` (all if None) with their ``segment`` and ``block``, and the block placement."""
        rows = self.corpus.read(cells)
        segment = F.col("scope").cast("bigint") * self.cell_count + F.col("cell")
        rows = rows.withColumns(
            {"segment": segment, "lane": F.pmod(segment, F.lit(_LANES))}
        )
        sizes = _count_by(rows.select("lane"), _LANES)
        if sizes.max() > self.block_rows:
            rows = self._without_surplus_copies(rows)
            sizes = _count_by(rows.select("lane"), _LANES)
        placement = Placement(sizes, self.block_rows)
        with_ranges = rows.join(
            _ranges(
                rows.sparkSession, "lane", placement.first_block, placement.block_count
            ),
            "lane",
        )
        block = F.col("first") + bucket(F.col("count"), "neighbor_id", "scope")
        return (
            with_ranges.select(
                "neighbor_id", "vector", "segment", block.alias("block")
            ),
            placement,
        )

    def _without_surplus_copies(self, rows: DataFrame) -> DataFrame:
        """In oversized cells, keep only the ``largest_k`` smallest IDs per segment and vector, as smaller IDs win ties.

        Otherwise every duplicate of a very common vector would probe every block containing its duplicates.
        """
        sizes = _count_by(rows.select("cell"), self.cell_count)
        is_oversized = isin_filter("cell", np.flatnonzero(sizes > self.block_rows))
        top_rows = top_per_group(
            rows.filter(is_oversized),
            ["segment", "vector"],
            ["neighbor_id"],
            self.largest_k,
        )
        return rows.filter(~is_oversized).unionByName(
            materialize(top_rows.select(rows.columns))
        )

    def _route(self, queries: DataFrame, placement: Placement) -> DataFrame:
        """Replicate each query to every ``block`` that contains any of its segments."""
        broadcast_placement = share(queries.sparkSession, placement)
        cell_count = self.cell_count

        @F.arrow_udf("array<bigint>")
        @frees_memory
        def find_blocks(cells: pa.Array, scopes: pa.Array) -> pa.Array:
            return broadcast_placement.value.blocks_of(
                pa.table({"cells": cells, "scopes": scopes}), cell_count
            )

        block = F.explode_outer(find_blocks("cells", "scopes")).alias("block")
        return queries.select(
            "query_no", "vector", "k", "radius", "scopes", "cells", block
        ).filter("block IS NOT NULL")

    def _with_own_cells(
        self, visits: DataFrame, rows: DataFrame, block_count: int
    ) -> DataFrame:
        """Restrict each replicated query's ``cells`` to those in its block, since the full list grows with the corpus."""
        cell = F.pmod("segment", F.lit(self.cell_count)).cast("int")
        block_cells = rows.groupBy("block").agg(F.collect_set(cell).alias("held"))
        block_cells = broadcast_if_small(
            block_cells,
            block_count,
            4 * min(self.cell_count, self.block_rows) + NARROW_ROW_BYTES,
        )
        return (
            visits.join(block_cells, "block")
            .withColumn("cells", F.array_intersect("cells", "held"))
            .drop("held")
        )


def _count_by(values: DataFrame, size: int) -> np.ndarray:
    """Count the occurrences of each integer in ``range(size)`` in a single-column DataFrame."""
    value_counts = values.groupBy(values.columns).count().toArrow()
    counts = np.zeros(size, np.int64)
    counts[value_counts.column(0).to_numpy()] = value_counts["count"].to_numpy()
    return counts


def _ranges(
    spark: SparkSession, key: str, first: np.ndarray, count: np.ndarray
) -> DataFrame:
    """Build a lookup table from each array index to its (``first``, ``count``) range, omitting empty ranges."""
    keys = np.flatnonzero(count)
    table = pa.table(
        {
            key: keys,
            "first": first[keys].astype(np.int32),
            "count": count[keys].astype(np.int32),
        }
    )
    return broadcast_if_small(spark.createDataFrame(table), len(keys))
