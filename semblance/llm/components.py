"""Distributed computation of a graph's connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.operators.joins import hint_sort_merge
from semblance.steps import IntermediateTables


def connected_components(edges: DataFrame, steps: IntermediateTables) -> DataFrame:
    """Return one edge per ``node``, with ``parent`` set to the minimum node in its connected component.

    Input edges must point from a ``node`` to a smaller ``parent``. Each iteration links a node's other parents to its
    minimum parent (hooking), then points the node at that parent's own minimum parent (pointer jumping). This preserves
    the components while halving path lengths. Neighbours are only aggregated, never collected into lists.
    """
    stale_tables = []
    while True:
        stale_tables.append(
            steps.save(edges.groupBy("node").agg(F.min("parent").alias("least")))
        )
        min_parents = hint_sort_merge(stale_tables[-1])
        hooks = (
            edges.join(min_parents, "node")
            .filter("parent > least")
            .selectExpr("parent AS node", "least AS parent")
        )
        grandparents = min_parents.toDF("node", "via").join(
            min_parents.toDF("via", "beyond"), "via", "left"
        )
        jumps = grandparents.selectExpr(
            "node", "coalesce(beyond, via) AS parent", "beyond IS NOT NULL AS moved"
        )
        edges = steps.save(
            jumps.union(hooks.distinct().withColumn("moved", F.lit(True))),
            *stale_tables
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
        stale_tables = [edges]
