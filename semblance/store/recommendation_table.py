"""Precomputed recommendation lists with incremental updates.

A list changes only if a vector is added or removed within its radius, the distance to its k-th neighbour. Finding such
lists is a reverse nearest neighbour search (Yang and Lin, ICDE 2001): a table synced with an index stores the maximum
radius per index cell, and a sync reads only the cells that have a changed vector within that radius.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from semblance.layout import NUM_RECOMMENDATIONS
from semblance.neighbors.block import NEIGHBORS_TYPE
from semblance.neighbors.join import nearest_neighbors
from semblance.neighbors.metrics import Euclidean, Metric
from semblance.neighbors.reach import cell_lower_bounds
from semblance.operators.joins import broadcast_if_small, hint_sort_merge
from semblance.operators.recommend import (
    lists_for,
    recommendation_lists,
    recommended_ids,
    update_recommendation_lists,
)
from semblance.scratch import materialize
from semblance.sources.partitioned import KeyedTable
from semblance.store.vector_index import Snapshot


class RecommendationTable:
    """A table with one row of ``image_id`` and ``neighbors`` per vector."""

    def __init__(self, spark: SparkSession, folder: str):
        self.storage = KeyedTable(spark, folder, ["image_id"])

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.storage.create(
            StructType.fromDDL(f"image_id bigint, neighbors {NEIGHBORS_TYPE}")
        )

    def read(self) -> DataFrame:
        return self.storage.read().filter(F.col("neighbors").isNotNull())

    def matching(self, ids: DataFrame) -> DataFrame:
        """Return the lists for ``ids``, reading only their buckets. ``ids`` must be materialized."""
        return self.storage.matching(ids).filter(F.col("neighbors").isNotNull())

    def compute(self, vectors: DataFrame, metric: Metric = Euclidean()) -> None:
        """Compute exact lists for ``vectors`` and overwrite the table."""
        self.storage.replace(
            recommendation_lists(vectors, metric=metric), index_version=None
        )

    def refresh(
        self, vectors: DataFrame, changed_ids: DataFrame, metric: Metric = Euclidean()
    ) -> DataFrame:
        """Update the lists for ``vectors``, where only the distinct ``changed_ids`` were inserted, updated or deleted.

        Only changed lists are written. Returns every old or new id with its ``status`` and its
        current ``recommended_image_ids``. For indexed vectors, ``sync`` reads far less data.
        """
        existing = self.read()
        diff = materialize(
            _diff_recommendations(
                update_recommendation_lists(
                    existing, vectors, changed_ids, metric=metric
                ),
                existing,
            )
        )
        self.storage.merge(
            diff.filter("NOT is_current").select("image_id", "neighbors"),
            index_version=None,
        )
        return recommended_ids(diff.drop("is_current"))

    def sync(self, index: Snapshot, metric: Euclidean = Euclidean()) -> None:
        """Update the table to the exact lists for an index snapshot. Always use the same index and ``metric``.

        The first call computes all lists. Later calls recompute only those that may be affected by changes since the
        last sync. The index version is committed atomically with the lists, so a failed sync is safe to retry.
        """
        properties = self.storage.properties()
        sync_properties = {
            "index_version": index.version,
            "centres": index.centres_name,
        }
        if properties.get("index_version") == index.version:
            return
        if properties.get("index_version") is None:
            lists = materialize(
                lists_for(
                    index.vectors, index, metric=metric, probing=index.probing(1.0)
                )
            )
            radii = _cell_radii(lists, index.vectors, index.layout.centre_count)
            return self.storage.lay_out(
                lists, index.row_count, radii=radii.tolist(), **sync_properties
            )

        if properties["centres"] == index.centres_name:
            radii = np.array(properties["radii"])
        else:
            radii = _cell_radii(self.read(), index.vectors, index.layout.centre_count)
        changes = materialize(index.changes_since(properties["index_version"]))
        upserted = changes.filter("embedding IS NOT NULL").drop("before")
        affected = index.lookup(self._disturbed_by(changes, index, radii, metric))
        queries = materialize(upserted.union(affected.select(upserted.columns)))
        lists = materialize(
            lists_for(queries, index, metric=metric, probing=index.probing(1.0))
        )
        radii = np.maximum(radii, _cell_radii(lists, queries, len(radii)))
        deleted_ids = changes.filter("embedding IS NULL").select("image_id")
        self.storage.merge(
            lists.unionByName(deleted_ids, allowMissingColumns=True),
            radii=radii.tolist(),
            **sync_properties,
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the ids whose ``recommended_image_ids`` changed since ``version``, with their ``status``."""
        previous = self.storage.version(version)
        latest = self.storage.version()
        sides = self.storage.rewritten(latest, previous), self.storage.rewritten(
            previous, latest
        )
        diff = _diff_recommendations(
            *(side.filter("neighbors IS NOT NULL") for side in sides)
        )
        return recommended_ids(diff.filter("status != 'same'").drop("is_current"))

    def _disturbed_by(
        self, changes: DataFrame, index: Snapshot, radii: np.ndarray, metric: Euclidean
    ) -> DataFrame:
        """Return the unchanged ids for which a changed vector, old or new, ranks at or before the k-th neighbour."""
        changed_vectors = changes.selectExpr(
            "image_id AS neighbor_id", "explode(array(before, embedding)) AS vector"
        ).dropna()
        cells = np.flatnonzero(
            cell_lower_bounds(changed_vectors, index.centres)
            <= metric.point_radius(radii)
        )
        nearby_rows = index.in_cells(cells.tolist(), "centre_id")
        queries = nearby_rows.selectExpr(
            "image_id", "centre_id", "embedding AS vector", "1 AS k"
        )
        nearest = nearest_neighbors(queries, changed_vectors, metric).withColumn(
            "change", F.get("neighbors", 0)
        )

        # Filter by cell radius to prune most ids before fetching their lists.
        radii_df = changes.sparkSession.createDataFrame(
            pa.table({"centre_id": np.arange(len(radii)), "radius": radii})
        )
        within_radius = nearest.join(
            broadcast_if_small(radii_df, len(radii)), "centre_id"
        ).filter("change.distance <= radius")
        unchanged = within_radius.join(
            hint_sort_merge(changes.select("image_id")), "image_id", "left_anti"
        )
        candidates = materialize(unchanged.select("image_id", "change"))
        candidate_lists = candidates.join(
            hint_sort_merge(self.matching(candidates)), "image_id"
        )
        return candidate_lists.filter(
            _kth_neighbor().isNull() | (F.col("change") <= _kth_neighbor())
        ).select("image_id")


def _diff_recommendations(new_lists: DataFrame, old_lists: DataFrame) -> DataFrame:
    """Return each id in either input with its ``status``, new ``neighbors``, and whether its old row ``is_current``."""
    joined = new_lists.join(old_lists.toDF("image_id", "before"), "image_id", "full")
    status = (
        F.when(F.isnull("neighbors"), "removed")
        .when(F.isnull("before"), "added")
        .when(F.col("before.neighbor_id") == F.col("neighbors.neighbor_id"), "same")
        .otherwise("changed")
    )
    is_current = F.col("before").eqNullSafe(F.col("neighbors")).alias("is_current")
    return joined.select("image_id", status.alias("status"), "neighbors", is_current)


def _kth_neighbor() -> Column:
    """Return the k-th neighbour, or null if the list is not full, in which case any vector qualifies for it."""
    return F.get("neighbors", NUM_RECOMMENDATIONS - 1)


def _cell_radii(
    lists: DataFrame, assignments: DataFrame, centre_count: int
) -> np.ndarray:
    """Return the maximum list radius per ``centre_id``, using ``assignments`` to map ids to centres."""
    list_radii = lists.select(
        "image_id",
        F.coalesce(_kth_neighbor()["distance"], F.lit(math.inf)).alias("radius"),
    )
    max_radii = (
        assignments.select("image_id", "centre_id")
        .join(hint_sort_merge(list_radii), "image_id")
        .groupBy("centre_id")
        .max("radius")
    )
    radii = np.zeros(centre_count)
    for centre_id, radius in max_radii.collect():
        radii[centre_id] = radius
    return radii
