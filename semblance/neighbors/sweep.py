"""Search with more queries than a block has rows, without replicating each query to every block it probes.

The number of blocks in a query's range grows with the corpus, so replication would grow quadratically. Instead, each
side is shuffled once. Corpus rows are written to shared storage, partitioned by block. Queries are sorted by scope and
cell, and each task searches them in batches, reading the blocks that a batch probes one at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.broadcasts import share
from semblance.functions.arrow import pack_vectors, slice_batches, to_matrix, to_pairs
from semblance.neighbors.block import ENTRIES_SCHEMA, Block, Matches
from semblance.neighbors.cells import Cells, Pairs
from semblance.neighbors.metrics import Metric
from semblance.neighbors.tiles import Placement, TiledCorpus
from semblance.neighbors.visits import (
    MAX_BUFFERED_VISITS,
    Visits,
    list_lengths,
    chunk_queries,
)
from semblance.scratch import materialize
from semblance.session import temporary_settings
from semblance.sources import filesystem
from semblance.sources.files import Folder
from semblance.steps import STEP_SETTINGS, IntermediateTables
from semblance.workers import frees_memory

# A query batch flushes its buffered matches once they exceed this count.
_MAX_BUFFERED_MATCHES = 2 * MAX_BUFFERED_VISITS

_DECODE_BATCH_SIZE = 2048

# Blocks are read many times, so they are stored in the format that is fastest to decode.
_PLAIN_PARQUET_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


class SweptCorpus(TiledCorpus):
    """A variant of ``TiledCorpus`` for query sets too large to replicate across blocks."""

    def search(self, queries: DataFrame, probing: Broadcast | None = None) -> DataFrame:
        """Return at least the ``k`` nearest rows in each query's ``cells``, materialized as ``ENTRIES_SCHEMA``.

        Given a broadcast ``Probing``, each query then also searches any other cells that are still in range.
        """
        spark = queries.sparkSession
        batch_size = max(1, self.block_rows // 2)
        rows, placement = self._place(None if probing else self._visited(queries))
        vector = (
            F.col("vector")
            if dict(rows.dtypes)["vector"] == "binary"
            else pack_vectors("vector")
        )
        blocks = rows.withColumn("vector", vector).repartitionById(
            self._tasks(spark, placement.total), "block"
        )
        # Leave headroom: range partitions are uneven, and queries that overflow a batch would have to reread their blocks.
        task_count = self._tasks(spark, math.ceil(1.25 * queries.count() / batch_size))
        sort_keys = (
            "scopes",
            F.get("cells", F.expr("int(array_size(cells) div 2)")),
            "query_no",
        )
        query_df = queries.select(
            "query_no", "vector", "k", "radius", "scopes", "cells"
        )
        query_df = query_df.repartitionByRange(
            max(task_count, spark.sparkContext.defaultParallelism), *sort_keys
        )

        with IntermediateTables(spark, "blocks") as tables, temporary_settings(
            spark, STEP_SETTINGS
        ):
            folder = filesystem.qualify(spark, tables.new_folder())
            blocks.write.options(**_PLAIN_PARQUET_OPTIONS).partitionBy("block").parquet(
                folder
            )
            # Rows in an oversized lane are hashed across its blocks, which can leave a block empty.
            nonempty = {
                int(name.removeprefix("block="))
                for name in filesystem.list_subfolders(spark, folder)
                if "=" in name
            }
            broadcast_store = share(
                spark,
                _StoredBlocks(
                    folder, placement, nonempty, self.cell_count, self.metric
                ),
            )

            @frees_memory
            def search_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in _rebatch_queries(batches, batch_size):
                    query_no = batch["query_no"].to_numpy()
                    k = batch["k"].to_numpy()
                    for matches in broadcast_store.value.answer(
                        batch, probing and probing.value
                    ):
                        yield from matches.entries(query_no, k).to_batches()

            return materialize(
                query_df.sortWithinPartitions(*sort_keys).mapInArrow(
                    search_partition, ENTRIES_SCHEMA
                )
            )


@dataclass(frozen=True)
class _StoredBlocks:
    """Task-side access to a Parquet table of ``neighbor_id``, ``vector`` and ``segment``, partitioned by block."""

    folder: str
    placement: Placement
    filled: set[int]
    cell_count: int
    metric: Metric

    def answer(
        self, queries: pa.Table, probing: tuple[Cells, float] | None
    ) -> Iterator[Matches]:
        """Yield the matches for a batch of queries, in multiple chunks only if they exceed the buffer limit."""
        vectors, k, radius = (
            to_matrix(queries["vector"]),
            queries["k"].to_numpy(),
            queries["radius"].to_numpy(),
        )
        initial_cells, scopes, matches = (
            to_pairs(queries["cells"]),
            to_pairs(queries["scopes"]),
            Matches(),
        )

        def search_block(block: Block | None, visits: Visits) -> Matches:
            return block.search(vectors, k, visits, radius) if block else Matches()

        def search_cells(cells: Pairs) -> Iterator[Matches]:
            nonlocal matches, radius
            visits = Visits(cells, scopes, self.cell_count, k)
            for block_id in sorted(
                self.placement.holding(visits.possible_segments()) & self.filled
            ):
                if len(
                    (
                        block_matches := search_block(
                            self._visited_part(block_id, visits), visits
                        )
                    ).query
                ):
                    matches = matches.merge(block_matches, k)
                    radius = np.minimum(radius, matches.radius(k))
                if len(matches.query) > _MAX_BUFFERED_MATCHES:
                    yield matches
                    matches = Matches()

        yield from search_cells(initial_cells)
        if probing:
            (cells, reach), points = probing, self.metric.points(vectors, asking=True)
            for extra_cells in _iter_cells_within_radius(
                cells, points, reach * self.metric.point_radius(radius), initial_cells
            ):
                yield from search_cells(extra_cells)
        yield matches

    def _visited_part(self, block_id: int, visits: Visits) -> Block | None:
        """Load the segments of a block that any query probes, or return None if there are none."""
        folder = Folder(self.folder)
        paths = [
            path
            for path, _ in folder.entries(f"block={block_id}", False)
            if path.endswith(".parquet")
        ]
        files = [pq.ParquetFile(pa.py_buffer(folder.read(path))) for path in paths]
        segments = np.unique(
            np.concatenate(
                [file.read(["segment"], use_threads=False)["segment"] for file in files]
            )
        )
        query_counts = {
            segment: len(query_indices)
            for segment, query_indices in visits.to(segments)
        }
        if not query_counts:
            return None
        parts = []
        while files:
            for rows in files.pop().iter_batches(_DECODE_BATCH_SIZE, use_threads=False):
                if len(rows := rows.filter(np.isin(rows["segment"], [*query_counts]))):
                    parts.append(
                        (
                            np.array(rows["neighbor_id"]),
                            to_matrix(rows["vector"]),
                            np.array(rows["segment"]),
                        )
                    )
        parts = [*map(np.concatenate, zip(*parts))]
        return Block(
            *parts, self.metric, sum(query_counts.values()) // len(query_counts)
        )


def _rebatch_queries(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Yield batches of about ``rows`` consecutive queries, or fewer if they have many cells or a large ``k``."""

    def split_buffer(buffer: list[pa.RecordBatch]) -> Iterator[pa.Table]:
        queries = pa.Table.from_batches(buffer)
        return chunk_queries(
            queries, list_lengths(queries, "cells") + queries["k"].to_numpy()
        )

    buffer = []
    for batch in slice_batches(batches, rows):
        if sum(map(len, buffer)) + len(batch) > rows:
            yield from split_buffer(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield from split_buffer(buffer)


def _iter_cells_within_radius(
    cells: Cells, points: np.ndarray, radius: np.ndarray, searched: Pairs
) -> Iterator[Pairs]:
    """Yield the result of ``Cells.within`` in chunks of about ``MAX_BUFFERED_VISITS`` pairs."""
    buffer, step = [], max(1, MAX_BUFFERED_VISITS // len(cells))
    for start in range(0, len(points), step):
        batch = slice(start, start + step)
        seen = slice(*np.searchsorted(searched[0], [start, start + step]))
        point, cell = cells.within(
            points[batch], radius[batch], (searched[0][seen] - start, searched[1][seen])
        )
        buffer.append(np.stack([start + point, cell]).astype(np.int32))
        if (
            batch.stop >= len(points)
            or sum(pairs.shape[1] for pairs in buffer) >= MAX_BUFFERED_VISITS
        ):
            pairs, buffer = np.hstack(buffer), []
            yield pairs[0], pairs[1]
