"""Approximate k-nearest-neighbour graph construction that stops as soon as the measured recall reaches its target.

The first step uses a fixed number of probes. Unlike in an index, the cell size stays constant as the table grows.
Searching the cells is a dense matrix product, which is far cheaper per pair than NN-descent's scattered comparisons.
After each step, the neighbour lists of about a thousand random rows are compared with their exact lists. While recall
is too low, the graph is refined by NN-descent and then by increasing the probe count, ending in the exact graph.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.functions.hashing import bucket
from semblance.neighbors.clustering import seed_centres
from semblance.neighbors.descent import Descent, Graph, descend
from semblance.neighbors.join import nearest_neighbors, rank_neighbors
from semblance.neighbors.probes import PROBE_GROWTH_FACTOR, Probes, nearest_cells
from semblance.operators.joins import broadcast_if_small
from semblance.scratch import materialize

# This sample size estimates a recall of 0.9 with a standard error below 0.01, regardless of table size.
RECALL_SAMPLE_ROWS = 1024


def approximate_graphs(
    rows: DataFrame, k: int, descent: Descent = Descent()
) -> Iterator[Graph]:
    """Yield the ``k``-nearest-neighbour graph after each step, ending with the first that reaches ``descent.recall``.

    Rows must have a unique ``id`` and a finite ``vector`` of uniform length. A row is never its own neighbour, and may
    get fewer than ``k`` neighbours if its cells are very small.
    """
    rows = materialize(rows.select(F.col("id").cast("bigint"), "vector"))
    count, dimension = rows.agg(F.count("*"), F.max(F.array_size("vector"))).first()
    cell_count = math.ceil(count / descent.cell_rows)
    if cell_count <= descent.probes:
        yield Graph(
            rank_neighbors(_find_neighbor_lists(rows, rows, k)), count * count, 0.0
        )
        return
    centres = seed_centres(
        rows.select("vector"), (count, dimension), cell_count, descent.seed
    ).centres
    sample = materialize(
        rows.filter(
            bucket(max(1, count // RECALL_SAMPLE_ROWS), F.lit(descent.seed), "id") == 0
        )
    )
    ground_truth = materialize(_find_neighbor_lists(sample, rows, k))
    for graph in _refine_graphs(rows, k, Probes(centres, descent.probes), descent):
        yield graph
        if measured_recall(graph.links, ground_truth) >= descent.recall:
            return


def measured_recall(edges: DataFrame, ground_truth: DataFrame) -> float:
    """Compute the recall of ``edges`` against the exact neighbour lists in ``ground_truth``.

    An edge counts as a hit if its distance does not exceed the largest distance in its row's exact list.
    """
    list_count, expected = ground_truth.agg(
        F.count("*"), F.sum(F.array_size("neighbors"))
    ).first()
    bounds = broadcast_if_small(
        ground_truth.select("id", F.array_max("neighbors.distance").alias("bound")),
        list_count,
    )
    return (
        edges.join(bounds, "id").filter("distance <= bound * (1 + 1e-12)").count()
        / expected
        if expected
        else 1.0
    )


def _refine_graphs(
    rows: DataFrame, k: int, probes: Probes, descent: Descent
) -> Iterator[Graph]:
    yield (graph := _probed_graph(rows, k, probes))
    initial_comparisons = graph.comparisons
    for refined in descend(rows, k, descent, graph.links):
        yield (
            graph := refined._replace(
                comparisons=initial_comparisons + refined.comparisons
            )
        )
    while probes.count < probes.centres.count:
        probes = probes._replace(count=PROBE_GROWTH_FACTOR * probes.count)
        next_graph = _probed_graph(rows, k, probes)
        yield (
            graph := next_graph._replace(
                comparisons=graph.comparisons + next_graph.comparisons
            )
        )


def _probed_graph(rows: DataFrame, k: int, probes: Probes) -> Graph:
    """Build a graph by exact search within each row's probed cells."""
    assigned = materialize(nearest_cells(rows, probes))
    lists = materialize(
        _find_neighbor_lists(
            assigned.withColumn("probed", F.col("cells")), assigned, k, probes
        )
    )
    cell_stats = (
        lists.select(F.posexplode("probed"))
        .groupBy("col")
        .agg(F.count("*"), F.count_if(F.col("pos") == 0))
    )
    comparisons = cell_stats.toDF("cell", "visits", "size").selectExpr(
        f"sum(size * (visits + {probes.centres.count}))"
    )
    return Graph(rank_neighbors(lists.drop("probed")), comparisons.first()[0], 1.0)


def _find_neighbor_lists(
    queries: DataFrame, rows: DataFrame, k: int, probes: Probes | None = None
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in ``rows``, excluding self-matches.

    With ``probes``, the candidates are limited to rows whose first cell is one of the query's ``cells``.
    """
    corpus = rows.selectExpr(
        "id AS neighbor_id", "vector", *(["cells[0] AS cell"] if probes else [])
    )
    lists = nearest_neighbors(
        queries.withColumn("k", F.lit(k + 1)), corpus, probing=probes and probes.chosen
    )
    return lists.withColumn(
        "neighbors",
        F.expr(f"slice(filter(neighbors, entry -> entry.neighbor_id != id), 1, {k})"),
    )
