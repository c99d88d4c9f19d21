"""A cheap prefilter for candidate pairs, using the top principal components (PCA) of a block's points.

Projection never increases a distance, so a pair that exceeds the threshold in the sketch can safely be pruned.
"""

from dataclasses import dataclass

import numpy as np

from semblance.neighbors.metrics import FLOAT32_EPSILON, FLOAT32_UNDERFLOW, row_dots

_MIN_ROWS = 8192
_SAMPLE_ROWS = 2048
_EXPLAINED_VARIANCE = 0.98
_EXTRA_COMPONENTS = 8

# Computing one exact distance costs about as much as this many pairs in a full matrix product.
_EXACT_DISTANCE_COST = 100


@dataclass(frozen=True)
class Sketch:
    """A PCA projection. ``basis`` has one component per column; ``rows`` holds the block's points after ``_project``."""

    origin: np.ndarray
    basis: np.ndarray
    rows: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray) -> "Sketch | None":
        """Fit a sketch, or return None if the points are too few or need too many components for it to be worthwhile."""
        if len(points) < _MIN_ROWS:
            return None
        sample = points[:: max(1, len(points) // _SAMPLE_ROWS)].astype(np.float64)
        origin = sample.mean(axis=0)
        variances, components = np.linalg.eigh((sample - origin).T @ (sample - origin))
        rank = (
            np.count_nonzero(
                np.cumsum(variances) > (1 - _EXPLAINED_VARIANCE) * variances.sum()
            )
            + _EXTRA_COMPONENTS
        )
        if 2 * rank > len(components):
            return None
        basis = components[:, -rank:].copy()
        return cls(
            origin, basis, _project(points, origin, basis, np.zeros(len(points)))
        )

    def probes(self, points: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Encode queries so a dot product with ``rows`` is positive only if the squared distance exceeds ``threshold``."""
        projected = _project(points, self.origin, self.basis, threshold)
        return np.column_stack([projected[:, 1::-1], -2 * projected[:, 2:]])

    def close_pairs(
        self, probes: np.ndarray, rows: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Return each candidate's probe index, offset in ``rows`` and distance lower bound (0), or None if too many pass."""
        is_close = probes @ self.rows[rows].T <= 0
        candidates = np.flatnonzero(is_close)
        if len(candidates) * _EXACT_DISTANCE_COST > is_close.size:
            return None
        return *np.divmod(candidates, is_close.shape[1]), np.zeros(len(candidates))


def _project(
    points: np.ndarray, origin: np.ndarray, basis: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Project each point to a row of: a lower bound on its squared norm minus ``threshold``, 1, and its coordinates.

    A point that could overflow float32 gets a bound low enough that it is never pruned.
    """
    projected = np.ones((len(points), basis.shape[1] + 2), np.float32)
    for start in range(0, len(points), _SAMPLE_ROWS):
        batch = slice(start, start + _SAMPLE_ROWS)
        centred = points[batch] - origin
        coordinates = centred @ basis
        scale = row_dots(centred, centred) + threshold[batch]
        error = 2 * (basis.shape[1] + 8) * FLOAT32_EPSILON * scale + FLOAT32_UNDERFLOW
        coordinates[scale > 1e30] = 0
        projected[batch, 0] = np.where(
            scale > 1e30,
            -1e37,
            row_dots(coordinates, coordinates) - threshold[batch] - error,
        )
        projected[batch, 2:] = coordinates
    return projected
