"""The rows searched by a neighbour join, with support for reading only selected cells."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from semblance.neighbors.census import Census
from semblance.operators.joins import isin_filter


@dataclass(frozen=True)
class Corpus:
    """A row source that supports cell pruning.

    ``read`` returns a superset of the rows in the given cells, or all rows for None. A corpus backed by an index also
    provides its row ``count``, and optionally a ``census`` of row counts per scope and cell.
    """

    read: Callable[[Sequence[int] | None], DataFrame]
    count: int | None = None
    census: Census | None = None

    @classmethod
    def of(cls, rows: DataFrame, cell_count: int) -> "Corpus":
        """Wrap a DataFrame. Reads may filter by cell, but always require a full scan."""

        def read(cells: Sequence[int] | None) -> DataFrame:
            return (
                rows
                if cells is None or 2 * len(cells) >= cell_count
                else rows.filter(isin_filter("cell", cells))
            )

        return cls(read)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Corpus":
        """Return a corpus that applies ``func`` on each read. ``func`` must preserve all rows."""
        return replace(self, read=lambda cells: func(self.read(cells)))

    def read_segments(self, segments: np.ndarray, cell_count: int) -> DataFrame:
        """Read a superset of the rows in ``segments``, each encoded as ``scope * cell_count + cell``."""
        return self.read(
            self.census.occupied_cells(segments)
            if self.census
            else np.unique(segments % cell_count)
        )
