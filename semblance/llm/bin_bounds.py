"""Bin-packing lower bounds based on dual feasible functions.

A function of item sizes is dual feasible if any items that fit in one bin still fit after it is applied to both the
sizes and the capacity. The sum of the mapped sizes divided by the mapped capacity is then a lower bound on the number
of bins. This module implements the families of Martello and Toth (1990), Fekete and Schepers (2001), and Carlier,
Clautiaux and Moukrim (2007).
"""

from functools import lru_cache

import numpy as np

# Maximum number of functions per family, sampled evenly over its parameter range.
_MAX_FAMILY_MEMBERS = 256


def select_best_dual_function(size_counts: np.ndarray) -> np.ndarray:
    """Return the function with the tightest lower bound for a histogram of item sizes from 0 to the capacity."""
    dual_functions = dual_feasible_functions(len(size_counts) - 1)
    return dual_functions[
        (dual_functions @ size_counts / dual_functions[:, -1]).argmax()
    ]


def compute_bin_lower_bound(size_counts: np.ndarray, dual_function: np.ndarray) -> int:
    """Compute a lower bound on the number of bins needed for a histogram of item sizes."""
    return int(-(-dual_function @ size_counts // dual_function[-1]))


@lru_cache(maxsize=2)
def dual_feasible_functions(capacity: int) -> np.ndarray:
    """Return a matrix with one row per function, holding its integer value at each size from 0 to ``capacity``."""
    size = np.arange(capacity + 1)
    free_space = np.arange(capacity, -1, -1)
    threshold = np.unique(
        np.linspace(1, max(capacity // 2, 1), _MAX_FAMILY_MEMBERS).astype(np.int64)
    )[:, None]
    steps = np.arange(1, min(capacity, _MAX_FAMILY_MEMBERS // 8) + 1)[:, None]

    # Items below the threshold map to 0; items that leave less free space than the threshold map to a full bin.
    threshold_family = np.where(
        free_space < threshold, capacity, np.where(size < threshold, 0, size)
    )
    # Divide the bin into steps + 1 intervals and round sizes down to whole intervals, each worth 1 / steps of a bin.
    # Sizes exactly on an interval boundary keep their original fraction of the bin.
    rounding_family = np.where(
        size * (steps + 1) % capacity == 0,
        size * steps,
        size * (steps + 1) // capacity * capacity,
    )
    # Small items count the threshold-sized units they contain; large items count the units they displace from the bin.
    large_item_values = 2 * (capacity // threshold - free_space // threshold)
    counting_family = np.where(
        size > free_space,
        large_item_values,
        np.where(size == free_space, capacity // threshold, 2 * (size // threshold)),
    )
    return np.concatenate([threshold_family, rounding_family, counting_family])
