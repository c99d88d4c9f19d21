"""Search by broadcasting a small set of queries and scanning the corpus without shuffling it."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from semblance.broadcasts import share
from semblance.functions.arrow import to_matrix, to_pairs
from semblance.neighbors.block import ENTRIES_SCHEMA, Block, Matches
from semblance.neighbors.cells import segment_visits
from semblance.neighbors.corpus import Corpus
from semblance.neighbors.metrics import Metric
from semblance.workers import frees_memory

# A task flushes its buffered matches once they exceed this count.
_MAX_BUFFERED_MATCHES = 1 << 20


@dataclass(frozen=True)
class ScannedCorpus:
    """An alternative to ``TiledCorpus`` for query sets small enough to broadcast."""

    corpus: Corpus
    cell_count: int
    metric: Metric

    def search(self, queries: DataFrame) -> DataFrame:
        """Return at least the ``k`` nearest rows in each query's probed cells, as ``ENTRIES_SCHEMA``."""
        cell_count, metric = self.cell_count, self.metric
        collected = queries.select(
            "query_no", "vector", "k", "radius", "scopes", "cells"
        ).toArrow()
        cells = to_pairs(collected["cells"])
        scalars = [collected[name].to_numpy() for name in ("query_no", "k", "radius")]
        visits = segment_visits(cells, to_pairs(collected["scopes"]), cell_count)
        broadcast_queries = share(
            queries.sparkSession, (to_matrix(collected["vector"]), visits, *scalars)
        )

        @frees_memory
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vectors, visits, query_no, k, radius = broadcast_queries.value
            matches = Matches()
            for batch in batches:
                segments = (
                    batch["scope"].to_numpy().astype(np.int64) * cell_count
                    + batch["cell"].to_numpy()
                )
                block = Block(
                    batch["neighbor_id"].to_numpy(),
                    to_matrix(batch["vector"]),
                    segments,
                    metric,
                    len(k),
                )
                matches = matches.merge(block.search(vectors, k, visits, radius), k)
                radius = np.minimum(radius, matches.radius(k))
                if len(matches.query) > _MAX_BUFFERED_MATCHES:
                    yield from matches.entries(query_no, k).to_batches()
                    matches = Matches()
            yield from matches.entries(query_no, k).to_batches()

        return self.corpus.read_segments(visits[1], cell_count).mapInArrow(
            scan_partition, ENTRIES_SCHEMA
        )
