"""Approximate search that probes only the cells with the nearest centres, bounding query cost for any data distribution.

Finding those centres is itself a nearest-neighbour search. A small set of centres is broadcast. A large set becomes the
corpus of a nearest-neighbour join, which clusters it into cells in turn, so an index of any size has at most two levels.
"""

from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.broadcasts import share
from semblance.functions.arrow import to_lists, to_matrix
from semblance.neighbors.clustering import Centres, assign_by_broadcast
from semblance.neighbors.corpus import Corpus
from semblance.neighbors.join import (
    CellChooser,
    ChosenCells,
    Probing,
    nearest_neighbors,
)
from semblance.neighbors.metrics import Euclidean, Metric
from semblance.neighbors.scoped_probes import cells_in_scope
from semblance.operators.joins import hint_sort_merge
from semblance.scratch import materialize
from semblance.workers import frees_memory


class Probes(NamedTuple):
    """Settings for probing the ``count`` cells whose centres are nearest to a query.

    Rows are looked up by their nearest centre, unless the corpus is partitioned into ``bounded_cells`` size-bounded
    cells. In that case the centres correspond to the leading cells, and the rest are searched only as a fallback.
    """

    centres: Centres
    count: int
    bounded_cells: int = 0

    @property
    def column(self) -> str:
        """The index column that the probed cell IDs refer to."""
        return "cell_id" if self.bounded_cells else "centre_id"

    @property
    def chosen(self) -> ChosenCells:
        return ChosenCells(self.bounded_cells or self.centres.count)


# The cell selection strategy of a search, or None if there is no index.
CellChoice = Probing | CellChooser | Probes | None

# Multiplier applied to the probe count when retrying queries that returned fewer than k results.
PROBE_GROWTH_FACTOR = 4


def nearest_cells(rows: DataFrame, probes: Probes) -> DataFrame:
    """Add a ``cells`` column listing the cells to probe for each row's ``vector``, nearest first."""
    centres, probe_count, _ = probes
    if centres.cells is None:
        queries = materialize(
            rows.select(
                F.struct("*").alias("row"), "vector", F.lit(probe_count).alias("k")
            )
        )
        nearest_centres = nearest_neighbors(
            queries, centres.table.toDF("neighbor_id", "vector")
        )
        return nearest_centres.select(
            "row.*", F.col("neighbors.neighbor_id").cast("array<int>").alias("cells")
        )
    broadcast_cells = share(rows.sparkSession, centres.cells)

    @F.arrow_udf("array<int>")
    @frees_memory
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        return to_lists(broadcast_cells.value.closest(to_matrix(vectors), probe_count))

    return rows.withColumn("cells", find_nearest_cells("vector"))


def assign_cells(rows: DataFrame, centres: Centres, name: str) -> DataFrame:
    """Add the ID of the centre nearest to each ``vector``, or null for a null vector. Supports any number of centres."""
    if centres.cells is not None:
        return assign_by_broadcast(rows, centres, name)
    with_cells = nearest_cells(rows.filter("vector IS NOT NULL"), Probes(centres, 1))
    assigned = with_cells.withColumn(name, F.col("cells")[0]).drop("cells")
    return assigned.unionByName(
        rows.filter("vector IS NULL").withColumn(name, F.lit(None).cast("int"))
    )


def find_neighbors(
    queries: DataFrame,
    corpus: DataFrame | Corpus,
    strategy: CellChoice,
    metric: Metric = Euclidean(),
    as_rows: bool = False,
) -> DataFrame:
    """Run ``nearest_neighbors``, with added support for ``Probes`` as the cell selection strategy.

    Each query is retried with more probes until it has ``k`` results. If the corpus has a census, one pass is enough.
    """
    if not isinstance(strategy, Probes):
        return nearest_neighbors(queries, corpus, metric, strategy, as_rows=as_rows)
    if isinstance(corpus, Corpus) and corpus.census:
        with_cells = materialize(
            cells_in_scope(queries, strategy.centres, corpus.census, strategy.count)
        )
        return nearest_neighbors(
            with_cells, corpus, metric, strategy.chosen, as_rows=as_rows
        )
    temp_columns = {"_query": F.monotonically_increasing_id(), "_wanted": F.col("k")}
    pending = queries.withColumns(temp_columns)
    completed = []
    while strategy.count < strategy.centres.count:
        with_cells = materialize(nearest_cells(pending, strategy))
        results = materialize(
            nearest_neighbors(
                with_cells, corpus, metric, strategy.chosen, as_rows=as_rows
            )
        )
        done_ids = results.filter(
            F.col("_wanted") == (F.col("rank") if as_rows else F.size("neighbors"))
        ).select("_query")
        if done_ids.count() == with_cells.count():
            return reduce(DataFrame.unionByName, completed, results).drop(*temp_columns)
        completed.append(results.join(hint_sort_merge(done_ids), "_query", "left_semi"))
        pending = with_cells.drop("cells").join(
            hint_sort_merge(done_ids), "_query", "left_anti"
        )
        strategy = strategy._replace(count=PROBE_GROWTH_FACTOR * strategy.count)
    with_all_cells = materialize(pending).withColumn(
        "cells", F.expr(f"sequence(0, {strategy.chosen.cell_count - 1})")
    )
    results = nearest_neighbors(
        with_all_cells, corpus, metric, strategy.chosen, as_rows=as_rows
    )
    return reduce(DataFrame.unionByName, completed, results).drop(*temp_columns)
