"""Task-local step of the nearest-neighbour join: match a batch of queries against a block of rows.

A single-precision matrix product selects a few candidates per query, with a tolerance for rounding
error. Exact distances are computed only for those candidates, so the result matches a brute-force
search in double precision, including ties.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from semblance.functions.arrow import from_pairs, repeat_with_index
from semblance.neighbors.cells import Pairs
from semblance.neighbors.metrics import (
    FLOAT32_EPSILON,
    FLOAT32_UNDERFLOW,
    Metric,
    row_dots,
)
from semblance.neighbors.sketch import Sketch
from semblance.neighbors.visits import Visits, group_queries_by_key

NEIGHBORS_TYPE = "array<struct<distance: double, neighbor_id: bigint>>"
ENTRIES_SCHEMA = "query_no bigint, k bigint, distance double, neighbor_id bigint"

_PRODUCT_COLUMNS = 1024
_PRODUCT_ELEMENTS = 1 << 19
_HELD_CANDIDATES = 1 << 20
_DISTANCE_BATCH_SIZE = 256
_MIN_QUERIES_FOR_SKETCH = 1024


class Matches(NamedTuple):
    """Neighbours of a batch of queries, sorted by query, distance and id."""

    query: np.ndarray = np.empty(0, np.int64)
    distance: np.ndarray = np.empty(0, np.float64)
    neighbor_id: np.ndarray = np.empty(0, np.int64)

    def merge(self, other: "Matches", k: np.ndarray) -> "Matches":
        """Merge with ``other``, keeping the ``k`` nearest matches per query."""
        query, distance, neighbor_id = map(np.concatenate, zip(self, other))
        order = np.lexsort((neighbor_id, distance, query))
        sorted_query, rank = repeat_with_index(np.bincount(query))
        top_k = order[rank < k[sorted_query]]
        return Matches(query[top_k], distance[top_k], neighbor_id[top_k])

    def radius(self, k: np.ndarray) -> np.ndarray:
        """Return the distance to each query's ``k``-th match, or infinity if it has fewer than ``k``."""
        counts = np.bincount(self.query, minlength=len(k))
        radius = np.full(len(k), np.inf)
        radius[counts == k] = self.distance[np.cumsum(counts)[counts == k] - 1]
        return radius

    def lists(self, query_count: int) -> pa.ListArray:
        """Convert to an Arrow array with one ``NEIGHBORS_TYPE`` value per query."""
        entries = pa.StructArray.from_arrays(
            [self.distance, self.neighbor_id], ["distance", "neighbor_id"]
        )
        return from_pairs(self.query, entries, query_count)

    def entries(self, query_no: np.ndarray, k: np.ndarray) -> pa.Table:
        """Convert to an Arrow table with one ``ENTRIES_SCHEMA`` row per match."""
        query_columns = {
            "query_no": query_no[self.query],
            "k": k[self.query].astype(np.int64),
        }
        return pa.table(
            query_columns | {"distance": self.distance, "neighbor_id": self.neighbor_id}
        )


class Block:
    """Rows sorted by segment, the unit of search for a query. Vectors are deduplicated within each segment."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        segments: np.ndarray,
        metric: Metric,
        query_count: int,
    ):
        """``query_count`` is the estimated number of queries that will search this block."""
        hash_coefficients = np.random.default_rng(0).integers(
            1, 1 << 32, vectors.shape[1], np.uint64
        )
        fingerprints = np.einsum("ij,j->i", vectors.view(np.uint32), hash_coefficients)
        order = np.lexsort((ids, fingerprints, segments))
        hash_matches = np.flatnonzero(
            (np.diff(segments[order]) == 0) & (np.diff(fingerprints[order]) == 0)
        )
        is_first = np.ones(len(ids), bool)
        is_first[hash_matches + 1] = (
            vectors[order[hash_matches]] != vectors[order[hash_matches + 1]]
        ).any(axis=1)
        self._metric = metric
        self._ids = ids[order]
        self._first_id = np.append(np.flatnonzero(is_first), len(ids))
        self._vectors = vectors[order[is_first]]
        self._segments = segments[order[is_first]]
        self._held_segments = np.unique(self._segments)
        self._sketch = (
            Sketch.fit(metric.points(self._vectors))
            if query_count >= _MIN_QUERIES_FOR_SKETCH
            else None
        )

    def search(
        self,
        vectors: np.ndarray,
        k: np.ndarray,
        visits: Pairs | Visits,
        radius: np.ndarray,
    ) -> Matches:
        """Find each query's ``k`` nearest rows in its segments. Rows beyond its ``radius`` may be omitted.

        ``visits`` maps indices into ``vectors`` to the segments to search.
        """
        upper_bound = self._metric.point_radius(radius) ** 2
        points = _upcast_if_needed(self._metric.points(vectors, asking=True))
        probes = (
            self._sketch.probes(points, upper_bound)
            if self._sketch and np.isfinite(upper_bound).any()
            else None
        )
        matches, buffer, buffered_count = Matches(), [], 0
        queries_by_segment = (
            visits.to(self._held_segments)
            if isinstance(visits, Visits)
            else group_queries_by_key(visits, k).items()
        )
        for queries, rows in self._pairings(queries_by_segment):
            sketch_candidates = (
                None
                if probes is None
                else self._sketch.close_pairs(probes[queries], rows)
            )
            query_idx, row_idx, lower_bound = sketch_candidates or self._candidates(
                points, k, upper_bound, queries, rows
            )
            buffer.append((queries[query_idx], rows.start + row_idx, lower_bound))
            buffered_count += len(query_idx)
            if buffered_count > _HELD_CANDIDATES:
                matches = matches.merge(
                    self._measure(vectors, k, upper_bound, buffer), k
                )
                buffer = []
                buffered_count = 0
        return (
            matches.merge(self._measure(vectors, k, upper_bound, buffer), k)
            if buffer
            else matches
        )

    def _pairings(
        self, queries_by_segment: Iterable[tuple[int, np.ndarray]]
    ) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield (query indices, row slice) tiles small enough for their matrix product to fit in the CPU cache."""
        for segment, queries in queries_by_segment:
            segment_start = self._segments.searchsorted(segment)
            segment_end = self._segments.searchsorted(segment, "right")
            for start in range(segment_start, segment_end, _PRODUCT_COLUMNS):
                stop = min(start + _PRODUCT_COLUMNS, segment_end)
                batch_size = _PRODUCT_ELEMENTS // max(
                    stop - start, self._vectors.shape[1]
                )
                yield from (
                    (queries[i : i + batch_size], slice(start, stop))
                    for i in range(0, len(queries), batch_size)
                )

    def _candidates(
        self,
        points: np.ndarray,
        k: np.ndarray,
        upper_bound: np.ndarray,
        queries: np.ndarray,
        rows: slice,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find candidate pairs whose squared distance may be within ``upper_bound``.

        Returns each pair's index into ``queries``, index into ``rows`` and squared-distance lower bound.
        Tightens ``upper_bound`` in place for queries guaranteed to have ``k`` closer neighbours in these rows.
        """
        row_points = _upcast_if_needed(self._metric.points(self._vectors[rows]))
        # Centre on one of the rows so rounding error scales with the segment's extent, not the vector norms.
        origin = row_points[len(row_points) // 2]
        row_points = row_points - origin
        query_points = points[queries] - origin
        sq_norms = row_dots(query_points, query_points).astype(np.float64)
        estimates = query_points @ (-2 * row_points).T
        estimates += row_dots(row_points, row_points)

        # estimates + sq_norms is the squared distance, up to an additive abs_error and a multiplicative error_factor.
        rel_error = (row_points.shape[1] + 8) * FLOAT32_EPSILON
        abs_error = 3 * rel_error * sq_norms + FLOAT32_UNDERFLOW
        error_factor = 1 + 4 * rel_error
        kth_bound = (
            np.maximum(_kth_upper_bound(estimates, k[queries]) + sq_norms, 0)
            + abs_error
        ) * error_factor
        upper_bound[queries] = np.minimum(
            upper_bound[queries],
            (np.sqrt(kth_bound) + self._metric.point_radius(0.0)) ** 2,
        )
        threshold = np.minimum(
            upper_bound[queries] * error_factor + abs_error - sq_norms,
            np.finfo(estimates.dtype).max,
        )
        query_idx, row_idx = np.divmod(
            np.flatnonzero(estimates <= threshold.astype(estimates.dtype)[:, None]),
            len(row_points),
        )
        return (
            query_idx,
            row_idx,
            (estimates[query_idx, row_idx] + (sq_norms - abs_error)[query_idx])
            / error_factor,
        )

    def _measure(
        self,
        vectors: np.ndarray,
        k: np.ndarray,
        upper_bound: np.ndarray,
        candidates: list[tuple],
    ) -> Matches:
        """Compute exact distances for the candidates still within ``upper_bound``, returning one entry per id."""
        query_idx, row_idx, lower_bound = map(np.concatenate, zip(*candidates))
        query_idx, row_idx = (
            query_idx[lower_bound <= upper_bound[query_idx]],
            row_idx[lower_bound <= upper_bound[query_idx]],
        )
        distance = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _DISTANCE_BATCH_SIZE):
            batch = slice(start, start + _DISTANCE_BATCH_SIZE)
            distance[batch] = self._metric.distance(
                vectors[query_idx[batch]], self._vectors[row_idx[batch]]
            )
        pair_idx, id_offset = repeat_with_index(
            np.minimum(
                self._first_id[row_idx + 1] - self._first_id[row_idx], k[query_idx]
            )
        )
        return Matches(
            query_idx[pair_idx],
            distance[pair_idx],
            self._ids[self._first_id[row_idx[pair_idx]] + id_offset],
        )


def _upcast_if_needed(points: np.ndarray) -> np.ndarray:
    """Cast points to double precision if their squares could overflow single precision."""
    return (
        points.astype(np.float64) if max(points.max(), -points.min()) > 1e15 else points
    )


def _kth_upper_bound(values: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Return an upper bound on each row's ``k``-th smallest value, using the ``k``-th smallest group minimum."""
    num_groups = min(values.shape[1], max(64, 8 * int(k.max())))
    minima = (
        values[:, : values.shape[1] // num_groups * num_groups]
        .reshape(len(values), -1, num_groups)
        .min(axis=1)
    )
    minima.sort(axis=1)
    return np.where(
        k <= num_groups,
        minima[np.arange(len(values)), np.minimum(k, num_groups) - 1],
        np.inf,
    )
