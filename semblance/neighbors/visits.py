"""A memory-bounded representation of the visits, or (query, segment) pairs, for a batch of queries.

A query searches each of its cells in each of its scopes. The number of cells in range grows with the corpus, so the
query count alone is a poor estimate of the memory that the visits need.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from semblance.neighbors.cells import Pairs

# Approximate limit on the number of visits a task holds in memory at once.
MAX_BUFFERED_VISITS = 1 << 20


class Visits:
    """Queries indexed by cell and by scope. The two indexes are intersected lazily, one segment at a time."""

    def __init__(self, cells: Pairs, scopes: Pairs, cell_count: int, k: np.ndarray):
        self._by_cell = group_queries_by_key(cells, k)
        self._by_scope = group_queries_by_key(scopes, k)
        self._cell_count = cell_count
        self._query_count = len(k)

    def to(self, segments: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (segment, query indices) for each visited segment in ``segments``, which must be sorted ascending."""
        for scope, scope_segments in groupby(
            segments.tolist(), lambda segment: segment // self._cell_count
        ):
            if scope not in self._by_scope:
                continue
            in_scope = np.zeros(self._query_count, bool)
            in_scope[self._by_scope[scope]] = True
            for segment in scope_segments:
                query_indices = self._by_cell.get(segment % self._cell_count)
                if query_indices is not None and len(
                    query_indices := query_indices[in_scope[query_indices]]
                ):
                    yield segment, query_indices

    def possible_segments(self) -> Iterator[np.ndarray]:
        """Return a superset of the visited segments, as one array per scope."""
        cells = np.fromiter(self._by_cell, np.int64)
        return (scope * self._cell_count + cells for scope in self._by_scope)


def group_queries_by_key(pairs: Pairs, k: np.ndarray) -> dict[int, np.ndarray]:
    """Group (query, key) pairs by key, with each key's queries sorted by ascending ``k``."""
    queries, keys = pairs
    order = np.lexsort((k[queries], keys))
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(queries[order], starts[1:])))


def list_lengths(queries: pa.Table, column: str) -> np.ndarray:
    return pc.list_value_length(queries[column]).to_numpy().astype(np.int64)


def chunk_queries(queries: pa.Table, visits: np.ndarray) -> Iterator[pa.Table]:
    """Chunk consecutive queries by their ``visits`` counts. A chunk exceeds ``MAX_BUFFERED_VISITS`` by at most one query."""
    _, starts, counts = np.unique(
        (np.cumsum(visits) - visits) // MAX_BUFFERED_VISITS,
        return_index=True,
        return_counts=True,
    )
    return map(queries.slice, starts, counts)
