"""In-memory k-means for a single task, and the centre rebalancing logic that it shares with distributed k-means.

Each cell's points are summed in two random halves. The means of both halves lie close to the cell's mean, so using
them as two new centres splits the cell through its middle.
"""

import numpy as np

from semblance.neighbors.cells import Cells

_TOLERANCE = 0.01

# During the first steps, a cell over _CROWDED times the mean weight is split, and a low-weight cell is dropped.
_CROWDED, _EVENING_STEPS = 2.2, 12


def cluster_points(
    points: np.ndarray, count: int, weights: np.ndarray, max_steps: int = 50
) -> tuple[Cells, float]:
    """Run Lloyd's algorithm on points that are already in random order.

    Returns the cells and the weighted fraction of points that one more step would reassign.
    """
    cells = Cells(points[:count].astype(np.float64))
    half = np.arange(len(points)) % 2
    weighted = np.column_stack([points, np.ones(len(points))]) * weights[:, None]
    cell_ids = cells.nearest(points)
    for step in range(1, max_steps + 1):
        half_sums = np.zeros((len(cells), 2, weighted.shape[1]))
        unique_keys, totals = sum_by_key(2 * cell_ids + half, weighted)
        half_sums[np.divmod(unique_keys, 2)] = totals
        successor_counts = count_successors(
            half_sums[:, :, -1], _CROWDED if step <= _EVENING_STEPS else np.inf
        )
        if 3 * step < 2 * max_steps and (successor_counts != 1).any():
            cells = Cells(next_centres(cells.centres, half_sums, successor_counts))
            cell_ids = cells.nearest(points)
            continue
        new_cells = Cells(
            next_centres(cells.centres, half_sums, np.ones_like(successor_counts))
        )
        new_cell_ids = new_cells.nearest(points)
        reassigned_fraction = weights[new_cell_ids != cell_ids].sum() / weights.sum()
        if reassigned_fraction <= _TOLERANCE or step == max_steps:
            break
        cells, cell_ids = new_cells, new_cell_ids
    return cells, reassigned_fraction


def sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the double-precision sum of the rows for each key."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return unique_keys, np.array(
        [
            rows[group].sum(axis=0, dtype=np.float64)
            for group in np.split(order, starts[1:])
        ]
    )


def count_successors(half_sizes: np.ndarray, split_factor: float) -> np.ndarray:
    """Return how many centres replace each centre: 0 if it is dropped, 1 if it is kept, or 2 if its cell is split.

    The smallest cells are paired with the largest splittable ones. In each pair, an empty cell is always dropped, and
    a below-average cell is dropped if its partner exceeds ``split_factor`` times the mean size.
    """
    sizes = half_sizes.sum(axis=1)
    ascending = np.argsort(sizes, kind="stable")
    large = ascending[::-1][half_sizes[ascending[::-1]].all(axis=1)]
    small = ascending[: len(large)]
    should_split = (sizes[small] == 0) | (sizes[small] < sizes.mean()) & (
        sizes[large] > split_factor * sizes.mean()
    )
    successor_counts = np.ones(len(sizes), np.int64)
    successor_counts[large[should_split]], successor_counts[small[should_split]] = 2, 0
    return successor_counts


def next_centres(
    centres: np.ndarray, half_sums: np.ndarray, successor_counts: np.ndarray
) -> np.ndarray:
    """Compute the next centres from the output of ``count_successors``, preserving their order.

    For each half of each cell, ``half_sums`` holds the weighted sum of its points followed by their total weight.
    """
    first_sums = np.where(
        successor_counts[:, None] == 2, half_sums[:, 0], half_sums.sum(axis=1)
    )
    totals = np.stack([first_sums, half_sums[:, 1]], axis=1)[
        np.arange(2) < successor_counts[:, None]
    ]
    sizes = totals[:, -1:]
    return np.where(
        sizes > 0,
        totals[:, :-1] / np.maximum(sizes, 1),
        np.repeat(centres, successor_counts, axis=0),
    )


def in_spatial_order(cells: Cells) -> Cells:
    """Renumber centres by spatial locality, so that the cells a query probes are stored and shuffled together."""
    return Cells(_order_by_bisection(cells.centres))


def _order_by_bisection(centres: np.ndarray) -> np.ndarray:
    """Sort along the principal direction, split where the two sides differ most, and recurse on each side."""
    if len(centres) <= 2:
        return centres
    offsets = centres - centres.mean(axis=0)
    projection = offsets @ offsets[0]
    for _ in range(8):
        projection = offsets @ (np.sign(projection) @ offsets)
    order = np.argsort(projection, kind="stable")
    splits = np.arange(len(centres) // 8 + 1, len(centres) * 7 // 8 + 1)
    scores = np.cumsum(projection[order])[splits - 1] ** 2 / (
        splits * (len(centres) - splits)
    )
    return np.concatenate(
        [
            _order_by_bisection(centres[side])
            for side in np.split(order, [splits[scores.argmax()]])
        ]
    )
