"""Select the cells to probe from the row counts in a ``Census``, before reading any corpus vectors.

A query probes the nearest cells that have rows in its scope, regardless of distance, until they contain several times
``k`` rows. This guarantees complete results in one pass, and a query with an empty scope reads nothing. Centres and
counts are broadcast when small and joined otherwise; both plans select the same cells.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semblance.broadcasts import share
from semblance.functions.arrow import from_pairs, to_matrix
from semblance.neighbors.census import Census
from semblance.neighbors.clustering import Centres
from semblance.neighbors.join import nearest_neighbors
from semblance.operators.joins import lookup, hint_sort_merge
from semblance.scratch import materialize
from semblance.workers import frees_memory

# Oversampling factor. Without it, the last results for a large k would be whichever rows the probed cells contain.
CANDIDATES_PER_RESULT = 4


def cells_in_scope(
    queries: DataFrame, centres: Centres, census: Census, least: int
) -> DataFrame:
    """Add the ``cells`` to probe, nearest first: a minimum of ``least``, unless fewer cells have rows in scope.

    Queries need ``vector`` and ``k``. Their ``scopes`` list none, one or all of the census scopes, and default to scope 0.
    Cells with no entry in ``centres`` are searched only by queries that could not otherwise return ``k`` results.
    """
    if "scopes" not in queries.columns:
        return cells_in_scope(
            queries.withColumn("scopes", F.lit([0])), centres, census, least
        ).drop("scopes")
    select_cells = (
        _select_cells_by_join
        if centres.cells is None or census.sizes is None
        else _select_cells_by_broadcast
    )
    with_cells = select_cells(queries, centres, census, least)
    if centres.count == census.cell_count:
        return with_cells
    totals = census.totals(centres.count)
    needs_fallback = F.col("k") > F.get(
        F.lit([*totals, sum(totals)]), _scope_index(F.col("scopes"), census)
    )
    all_cells = F.expr(f"sequence(0, {census.cell_count - 1})")
    return with_cells.withColumn(
        "cells", F.when(needs_fallback, all_cells).otherwise(F.col("cells"))
    )


def _select_cells_by_broadcast(
    queries: DataFrame, centres: Centres, census: Census, least: int
) -> DataFrame:
    broadcast = share(
        queries.sparkSession,
        (centres.cells, np.vstack([census.sizes, census.sizes.sum(axis=0)])),
    )

    @F.arrow_udf("array<int>")
    @frees_memory
    def select_cells(
        vectors: pa.Array, scope_indices: pa.Array, candidates: pa.Array
    ) -> pa.Array:
        (cells, sizes), scope_indices, candidates = (
            broadcast.value,
            scope_indices.to_numpy(),
            candidates.to_numpy(),
        )
        pairs = [np.empty((2, 0), np.int64)]
        for rows, scores in cells.scores(to_matrix(vectors)):
            order = np.argsort(scores, axis=1, kind="stable")
            counts = np.take_along_axis(sizes[scope_indices[rows]], order, axis=1) * (
                scope_indices[rows, None] >= 0
            )
            is_needed = (np.cumsum(counts > 0, axis=1) <= least) | (
                counts.cumsum(axis=1) - counts < candidates[rows, None]
            )
            query, rank = np.nonzero(is_needed & (counts > 0))
            pairs.append(np.stack([rows.start + query, order[query, rank]]))
        query, cell = np.concatenate(pairs, axis=1)
        return from_pairs(query, cell.astype(np.int32), len(scope_indices))

    return queries.withColumn(
        "cells",
        select_cells("vector", _scope_index(F.col("scopes"), census), _candidates()),
    )


def _select_cells_by_join(
    queries: DataFrame, centres: Centres, census: Census, least: int
) -> DataFrame:
    """Replicate the centres of non-empty cells per scope, and once for all scopes, then search them as a corpus."""
    scope_count = len(census.scopes) + 1
    scope_index = F.explode(
        F.array(_scope_index(F.array("scope"), census), F.lit(scope_count - 1))
    ).alias("scope")
    sizes = (
        census.table.select("cell", scope_index, "size")
        .groupBy("cell", "scope")
        .agg(F.sum("size").alias("size"))
    )
    sizes = materialize(
        sizes.withColumn(
            "neighbor_id", F.col("cell").cast("bigint") * scope_count + F.col("scope")
        )
    )
    corpus = materialize(
        sizes.join(hint_sort_merge(centres.table.toDF("cell", "vector")), "cell")
    )

    with_ids = materialize(
        queries.withColumn("_query", F.monotonically_increasing_id())
    )
    # Each of these cells has at least one candidate, which bounds the number of cells needed.
    max_cells = (
        F.least(F.greatest(_candidates(), F.lit(least)), F.lit(centres.count))
        .cast("int")
        .alias("k")
    )
    query_scopes = F.array_remove(
        F.array(_scope_index(F.col("scopes"), census)), -1
    ).alias("scopes")
    centre_queries = with_ids.select(
        "_query", "vector", _candidates().alias("candidates"), max_cells, query_scopes
    )
    ranked_cells = lookup(
        nearest_neighbors(centre_queries, corpus, as_rows=True),
        sizes.drop("scope"),
        "neighbor_id",
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("_query").orderBy("rank")
    ) - F.col("size")
    selected_cells = ranked_cells.withColumn("before", preceding_size).filter(
        f"rank <= {least} OR before < candidates"
    )
    sorted_cells = F.sort_array(F.collect_list(F.struct("rank", "cell")))["cell"].alias(
        "cells"
    )
    with_cells = with_ids.join(
        hint_sort_merge(selected_cells.groupBy("_query").agg(sorted_cells)),
        "_query",
        "left",
    )
    return with_cells.withColumn(
        "cells", F.coalesce("cells", F.array().cast("array<int>"))
    ).drop("_query")


def _scope_index(scopes: Column, census: Census) -> Column:
    """Return the census index of a query's single scope, ``len(census.scopes)`` for all scopes, or -1 for none."""
    index = (
        F.array_position(F.lit(census.scopes).cast("array<int>"), F.get(scopes, 0)) - 1
    )
    return (
        F.when(F.array_size(scopes) > 1, len(census.scopes))
        .otherwise(F.coalesce(index, F.lit(-1)))
        .cast("int")
    )


def _candidates() -> Column:
    return CANDIDATES_PER_RESULT * F.col("k").cast("bigint")
