"""Select the cells within a query's search range when there are too many centres to broadcast.

Whether a cell is in range depends only on its own centre and the query's nearest centre. Each query is therefore joined
to its nearest centre and replicated to every block of centres, which selects the same cells as ``Probing`` would.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.broadcasts import broadcast_scope, share
from semblance.functions.arrow import to_matrix
from semblance.functions.hashing import bucket
from semblance.neighbors.cells import Cells
from semblance.neighbors.clustering import Centres, max_collectable_centres
from semblance.neighbors.join import INITIAL_PROBE_FRACTION, Probing
from semblance.neighbors.metrics import Metric
from semblance.neighbors.probes import assign_cells
from semblance.operators.folding import fold_partitions
from semblance.operators.joins import lookup, hint_sort_merge
from semblance.scratch import materialize
from semblance.session import get_parallelism
from semblance.workers import frees_memory

_QUERIES_PER_BATCH = 1024


def make_range_probing(centres: Centres, reach: float) -> "Probing | JoinedProbing":
    """Return a strategy that probes all cells within ``reach``, for any number of centres."""
    return (
        JoinedProbing(centres, reach)
        if centres.cells is None
        else Probing(centres.cells, reach)
    )


@dataclass(frozen=True)
class JoinedProbing:
    """A ``CellChooser`` that joins queries against a table of centres."""

    centres: Centres
    reach: float

    @property
    def cell_count(self) -> int:
        return self.centres.count

    def choose(self, queries: DataFrame, metric: Metric) -> DataFrame:
        centres = self.centres
        reach = self.reach
        is_first_pass = "cells" not in queries.columns
        if is_first_pass:
            initial_columns = {
                "radius": F.lit(np.inf),
                "cells": F.array().cast("array<int>"),
            }
            queries = _with_nearest_centre(queries, centres).withColumns(
                initial_columns
            )

        @frees_memory
        def select_cells(batch: pa.Table, block: pa.Table) -> pa.Table:
            query = cell = np.empty(0, np.int64)
            if len(batch):
                nearest = np.unique(to_matrix(batch["centre"], np.float64), axis=0)
                cells = Cells(np.vstack([to_matrix(block["centre"]), nearest]))
                points = to_matrix(batch["vector"])
                radius = reach * metric.point_radius(batch["radius"].to_numpy())
                query, cell = (
                    cells.around(points, INITIAL_PROBE_FRACTION)
                    if is_first_pass
                    else cells.within(points, radius)
                )
            query = query[cell < len(block)]
            cell = cell[cell < len(block)]
            return pa.table(
                {
                    "query_no": batch["query_no"].take(query),
                    "cell": block["number"].take(cell),
                }
            )

        queries = materialize(queries)
        inputs = queries.select("query_no", "vector", "centre", "radius")
        grouped = _map_centre_blocks(
            inputs, "query_no", centres, select_cells, "query_no bigint, cell int"
        ).groupBy("query_no")
        joined = queries.join(
            hint_sort_merge(
                grouped.agg(F.sort_array(F.collect_list("cell")).alias("reached"))
            ),
            "query_no",
        )
        unsearched = joined.withColumn(
            "cells", F.array_except("reached", "cells")
        ).drop("reached")
        return materialize(unsearched.filter(F.array_size("cells") > 0))


def cell_lower_bounds(points: DataFrame, centres: Centres) -> np.ndarray:
    """Return, for each cell, a lower bound on the distance from its rows to any ``vector`` in ``points``."""
    if centres.cells is not None:
        return _lower_bounds_by_broadcast(points.select("vector"), centres.cells)

    def compute_bounds(batch: pa.Table, block: pa.Table) -> pa.Table:
        cells = Cells(to_matrix(block["centre"], np.float64))
        nearest = to_matrix(batch["centre"], np.float64)
        return pa.table(
            {
                "number": block["number"],
                "gap": cells.least_gaps(to_matrix(batch["vector"]), nearest),
            }
        )

    with_centre = materialize(
        _with_nearest_centre(points.select("vector").distinct(), centres)
    )
    bounds = _map_centre_blocks(
        with_centre, "vector", centres, compute_bounds, "number int, gap double"
    )
    return (
        bounds.groupBy("number")
        .agg(F.min("gap").alias("gap"))
        .toArrow()
        .sort_by("number")["gap"]
        .to_numpy()
    )


def _lower_bounds_by_broadcast(points: DataFrame, cells: Cells) -> np.ndarray:
    """Compute ``cell_lower_bounds`` with broadcast centres, to avoid replicating them for every batch of points."""
    with broadcast_scope():
        broadcast = share(points.sparkSession, cells)
        task_count = get_parallelism(points.sparkSession)

        def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                vectors = to_matrix(batch["vector"])
                yield broadcast.value.least_gaps(
                    vectors, broadcast.value.centres[broadcast.value.nearest(vectors)]
                )

        return fold_partitions(
            points.coalesce(task_count),
            task_count,
            compute_bounds,
            np.full(len(cells), np.inf),
            np.minimum,
        )


def _with_nearest_centre(rows: DataFrame, centres: Centres) -> DataFrame:
    return lookup(
        assign_cells(rows, centres, "number"),
        centres.table,
        "number",
        4 * centres.dimension,
    ).drop("number")


def _map_centre_blocks(
    queries: DataFrame,
    key: str,
    centres: Centres,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash materialized queries into batches by their unique ``key``; apply ``func`` to each (batch, centre block) pair."""
    batch_count = queries.count() // _QUERIES_PER_BATCH + 1
    block_size = max_collectable_centres(centres.dimension)
    queries = queries.withColumn("party", bucket(batch_count, key))
    queries = queries.withColumn(
        "block", F.expr(f"explode(sequence(0, {(centres.count - 1) // block_size}))")
    )
    blocks = centres.table.selectExpr("*", f"int(number div {block_size}) AS block")
    blocks = blocks.withColumn(
        "party", F.expr(f"explode(sequence(0, {batch_count - 1}))")
    )
    return (
        queries.groupBy("party", "block")
        .cogroup(blocks.groupBy("party", "block"))
        .applyInArrow(func, schema)
    )
