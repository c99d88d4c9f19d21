"""Voronoi partitioning of points, and the distance bound that lets a search prune most cells.

Every point belongs to the cell of its nearest centre. The hyperplane bisecting two centres therefore
separates their cells, and a query's distance to it is a lower bound on its distance to any point in the
other cell (Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce", VLDB 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from semblance.functions.arrow import repeat_with_index
from semblance.neighbors.metrics import row_dots

Pairs = tuple[np.ndarray, np.ndarray]

_NO_PAIRS = np.empty(0, np.int64), np.empty(0, np.int64)
_SCORE_ELEMENTS = 1 << 19
_ROUNDING = 1e-12


@dataclass(frozen=True)
class Cells:
    """Voronoi cell centres, with optional margins between each cell's points and its bounding hyperplanes.

    ``margins[i, j]`` is the minimum, over the points in cell ``j``, of the squared distance to centre ``i``
    minus the squared distance to centre ``j``.
    """

    centres: np.ndarray
    margins: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.centres)

    def scores(self, points: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each point's squared distances to all centres, minus its own squared norm, in batches."""
        centre_sq_norms = row_dots(self.centres, self.centres)
        batch_size = max(64, _SCORE_ELEMENTS // max(self.centres.shape))
        for start in range(0, len(points), batch_size):
            rows = slice(start, start + batch_size)
            scores = np.multiply(points[rows], -2, dtype=np.float64) @ self.centres.T
            scores += centre_sq_norms
            yield rows, scores

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to the cell with the nearest centre."""
        cells = np.empty(len(points), np.int32)
        for rows, scores in self.scores(points):
            cells[rows] = scores.argmin(axis=1)
        return cells

    def closest(self, points: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` cells with the nearest centres for each point, nearest first."""
        cells = np.empty((len(points), min(count, len(self))), np.int32)
        for rows, scores in self.scores(points):
            nearest_cells = np.sort(
                np.argpartition(scores, cells.shape[1] - 1, axis=1)[
                    :, : cells.shape[1]
                ],
                axis=1,
            )
            order = np.argsort(
                np.take_along_axis(scores, nearest_cells, axis=1), axis=1, kind="stable"
            )
            cells[rows] = np.take_along_axis(nearest_cells, order, axis=1)
        return cells

    def measure_margins(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Compute ``margins`` for these points. Results for several point sets merge by element-wise minimum."""
        margins = np.full((len(self), len(self)), np.inf)
        order = np.argsort(cells, kind="stable")
        for rows, scores in self.scores(points[order]):
            assigned_cells = cells[order[rows]]
            unique_cells, starts = np.unique(assigned_cells, return_index=True)
            scores -= scores[np.arange(len(assigned_cells)), assigned_cells][:, None]
            for cell, cell_scores in zip(unique_cells, np.split(scores, starts[1:])):
                np.minimum(margins[cell], cell_scores.min(axis=0), out=margins[cell])
        return np.ascontiguousarray(margins.T)

    def around(self, points: np.ndarray, ratio: float) -> Pairs:
        """Return (point, cell) pairs for cells within ``ratio`` times the point's distance to its nearest centre."""
        return self._reachable(points, np.zeros(len(points)), ratio)

    def within(
        self, points: np.ndarray, radius: np.ndarray, searched: Pairs = _NO_PAIRS
    ) -> Pairs:
        """Return (point, cell) pairs, excluding ``searched``, where the cell may hold a neighbour within ``radius``."""
        point_idx, cell_idx = self._reachable(points, radius, 0.0)
        is_new = ~np.isin(
            point_idx * len(self) + cell_idx,
            searched[0] * len(self) + searched[1],
            assume_unique=True,
        )
        return point_idx[is_new], cell_idx[is_new]

    def least_gaps(
        self, points: np.ndarray, assigned_centres: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound, per cell, on the distance from any of ``points`` to any point in that cell.

        ``assigned_centres`` holds each point's own centre, which may come from a superset of these centres.
        """
        centre_sq_norms = row_dots(self.centres, self.centres)
        lower_bounds = np.full(len(self), np.inf)
        for rows, scores in self.scores(points):
            batch_points = points[rows].astype(np.float64)
            batch_centres = assigned_centres[rows]
            sq_norm_sums = (
                row_dots(batch_centres, batch_centres)[:, None] + centre_sq_norms
            )
            centre_dists = np.sqrt(
                np.maximum(
                    sq_norm_sums * (1 + _ROUNDING) - 2 * batch_centres @ self.centres.T,
                    0,
                )
            )
            tolerance = _ROUNDING * (
                sq_norm_sums + row_dots(batch_points, batch_points)[:, None]
            )
            score_diff = (
                scores
                - row_dots(batch_centres, batch_centres - 2 * batch_points)[:, None]
                - tolerance
            )
            plane_dists = np.divide(
                score_diff,
                2 * centre_dists,
                out=np.zeros_like(score_diff),
                where=(score_diff > 0) & (centre_dists > 0),
            )
            np.minimum(lower_bounds, plane_dists.min(axis=0), out=lower_bounds)
        return lower_bounds

    def _reachable(self, points: np.ndarray, radius: np.ndarray, ratio: float) -> Pairs:
        """Return the (point, cell) pairs that the hyperplane bound cannot prune.

        A point in cell i is ``(score[j] - score[i]) / (2 * d)`` from the hyperplane between cells i and j,
        where ``d`` is the distance between their centres.
        """
        centre_sq_norms = row_dots(self.centres, self.centres)
        flat_indices = [np.empty(0, np.int64)]
        for rows, scores in self.scores(points):
            point_sq_norms = np.square(points[rows], dtype=np.float64).sum(axis=1)
            min_scores = scores.min(axis=1)
            unique_cells, inverse = np.unique(
                scores.argmin(axis=1), return_inverse=True
            )
            sq_norm_sums = centre_sq_norms[unique_cells, None] + centre_sq_norms
            centre_dists = np.sqrt(
                np.maximum(
                    sq_norm_sums * (1 + _ROUNDING)
                    - 2 * self.centres[unique_cells] @ self.centres.T,
                    0,
                )
            )
            bound_offset = _ROUNDING * sq_norm_sums - (
                0 if self.margins is None else self.margins[unique_cells]
            )
            search_radius = np.minimum(radius[rows], 1e100) + ratio * np.sqrt(
                np.maximum(min_scores + point_sq_norms, 0)
            )
            scores -= (min_scores + _ROUNDING * point_sq_norms)[:, None]
            is_candidate = (
                scores
                <= 2 * search_radius[:, None] * centre_dists[inverse]
                + bound_offset[inverse]
            )
            flat_indices.append(rows.start * len(self) + np.flatnonzero(is_candidate))
        return np.divmod(np.concatenate(flat_indices), len(self))


def segment_visits(cells: Pairs, scopes: Pairs, cell_count: int) -> Pairs:
    """Join ``cells`` and ``scopes`` on query into (query, segment) pairs, with segment ``scope * cell_count + cell``."""
    start = np.searchsorted(scopes[0], cells[0])
    end = np.searchsorted(scopes[0], cells[0], "right")
    pair_idx, offset = repeat_with_index(end - start)
    return (
        cells[0][pair_idx],
        scopes[1][start[pair_idx] + offset].astype(np.int64) * cell_count
        + cells[1][pair_idx],
    )
