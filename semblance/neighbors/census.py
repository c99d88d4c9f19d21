"""Row counts per scope and cell of a corpus.

A filter may match no rows in the cells around a query, or no rows at all. Without these statistics, a search can only
detect that by reading progressively more cells, ending in a full scan.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.operators.joins import broadcast_if_small, can_broadcast

_ENTRY_BYTES = 16


@dataclass(frozen=True)
class Census:
    """Row counts backed by a stored ``table`` with ``cell``, ``scope`` and ``size`` columns.

    Sizes for the same (cell, scope) pair are summed. Scopes are assumed to have low cardinality.
    """

    table: DataFrame
    cell_count: int

    @classmethod
    def unscoped(cls, spark: SparkSession, sizes: np.ndarray) -> "Census":
        """Build a census from per-cell row counts, assigning every row to scope 0."""
        cells = np.flatnonzero(sizes).astype(np.int32)
        table = pa.table(
            {"cell": cells, "scope": np.zeros_like(cells), "size": sizes[cells]}
        )
        return cls(spark.createDataFrame(table).coalesce(1), len(sizes))

    @cached_property
    def scopes(self) -> list[int]:
        """The non-empty scopes, in ascending order."""
        return sorted(
            scope for (scope,) in self.table.select("scope").distinct().collect()
        )

    @cached_property
    def sizes(self) -> np.ndarray | None:
        """Row counts as a ``(len(scopes), cell_count)`` matrix, or None if it would be too large to broadcast."""
        if not can_broadcast(len(self.scopes) * self.cell_count, _ENTRY_BYTES):
            return None
        scope, cell, size = (
            column.to_numpy()
            for column in self.table.select("scope", "cell", "size").toArrow()
        )
        sizes = np.zeros((len(self.scopes), self.cell_count), np.int64)
        np.add.at(sizes, (np.searchsorted(self.scopes, scope), cell), size)
        return sizes

    def totals(self, cell_limit: int) -> list[int]:
        """Return the row count for each of the ``scopes`` across the first ``cell_limit`` cells."""
        sums = dict(
            self.table.filter(F.col("cell") < cell_limit)
            .groupBy("scope")
            .sum("size")
            .collect()
        )
        return [sums.get(scope, 0) for scope in self.scopes]

    def occupied_cells(self, segments: np.ndarray) -> np.ndarray:
        """Return the distinct cells of the non-empty ``segments``, each encoded as ``scope * cell_count + cell``."""
        scope, cell = np.divmod(np.unique(segments), self.cell_count)
        if self.sizes is not None:
            scope, cell = scope[is_known := np.isin(scope, self.scopes)], cell[is_known]
            return np.unique(
                cell[self.sizes[np.searchsorted(self.scopes, scope), cell] > 0]
            )
        requested = self.table.sparkSession.createDataFrame(
            pa.table({"scope": scope, "cell": cell})
        )
        matched = self.table.join(
            broadcast_if_small(requested, len(cell)), ["scope", "cell"], "left_semi"
        )
        return np.sort(matched.select("cell").distinct().toArrow()["cell"].to_numpy())
