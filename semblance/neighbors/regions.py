"""Partition a table of vectors into regions of bounded size by hierarchical k-means (Nistér and Stewénius, CVPR 2006).

All oversized regions are split in parallel. For each one, a task fits a few centres to a small sample, and every row
is then assigned to the nearest of them. Each row is compared with a bounded number of centres per level, and there are
about log(n) / log(128) levels, so the cost per row grows very slowly with table size.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semblance.broadcasts import share
from semblance.functions.arrow import runs, to_matrix
from semblance.functions.hashing import bucket
from semblance.neighbors.cells import Cells
from semblance.neighbors.kmeans import cluster_points, in_spatial_order
from semblance.operators.joins import broadcast_if_small, can_broadcast
from semblance.scratch import materialize
from semblance.session import get_parallelism
from semblance.workers import frees_memory

MAX_BRANCHES = 128

_SAMPLE_PER_BRANCH = 32
_LEAST_SUPPORT = 4
_FORK_STEPS = 12
_ROUTED_AT_ONCE = 1 << 14
_REGION_BYTES = 96

# Vectors still in the same region after this many levels are treated as duplicates and split at random.
_LEVELS_BY_DISTANCE = 8


def split_into_regions(points: DataFrame, max_rows: int, dimension: int) -> DataFrame:
    """Split regions by extending their ``region`` path until none has more than ``max_rows`` rows.

    ``points`` must be materialized, with a ``vector`` and a unique random ``key``. Nearby regions sort together.
    """
    completed = []
    while True:
        oversized = materialize(
            points.groupBy("region")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > max_rows)
        )
        if not (count := oversized.count()):
            return reduce(DataFrame.unionByName, completed, points)
        oversized = broadcast_if_small(oversized, count, _REGION_BYTES)
        completed.append(points.join(oversized, "region", "left_anti"))
        # Branch sizes are uneven, so target a third of the limit to leave few that need another split.
        branch_count = F.least(
            F.ceil(3 * F.col("size") / max_rows), F.lit(MAX_BRANCHES)
        )
        rows_to_split = points.join(oversized, "region").withColumn(
            "branches", branch_count
        )
        splits = _fit_splits(
            rows_to_split, count, by_distance=len(completed) <= _LEVELS_BY_DISTANCE
        )
        route = (
            _route_by_broadcast
            if can_broadcast(count, 8 * MAX_BRANCHES * dimension)
            else _route_by_shuffle
        )
        points = materialize(route(rows_to_split, splits).select(points.columns))


def region_prefix(region: str) -> Column:
    """Return the region path without its last octal digit, a prefix shared by up to eight neighbouring regions."""
    return F.left(F.col(region), F.length(region) - 1)


def _fit_splits(forking: DataFrame, count: int, by_distance: bool) -> DataFrame:
    """Return the ``size`` and serialized branch ``centres`` of each ``region``, dropping centres fitted only to outliers."""

    @frees_memory
    def fit_centres(sample: pa.Table) -> pa.Table:
        points = to_matrix(sample.sort_by("key")["vector"])
        _, first_indices, weights = np.unique(
            points.view(f"V{points[0].nbytes}"), return_index=True, return_counts=True
        )
        order = np.argsort(first_indices)
        branch_count = sample["branches"][0].as_py() if by_distance else 1
        cells, _ = cluster_points(
            points[first_indices[order]], branch_count, weights[order], _FORK_STEPS
        )
        supported = Cells(
            cells.centres[
                np.bincount(cells.nearest(points), minlength=len(cells))
                >= _LEAST_SUPPORT
            ]
        )
        centres = pa.array([in_spatial_order(supported).centres.tobytes()])
        return sample.select(["region", "size"])[:1].append_column("centres", centres)

    sample = forking.filter(
        F.pmod(F.xxhash64("key", "region"), "size")
        < F.col("branches") * _SAMPLE_PER_BRANCH
    )
    groups = sample.repartition(
        min(count, get_parallelism(forking.sparkSession)), "region"
    ).groupBy("region")
    return groups.applyInArrow(
        fit_centres, "region string, size bigint, centres binary"
    )


def _route_by_broadcast(forking: DataFrame, forks: DataFrame) -> DataFrame:
    broadcast_centres = share(
        forking.sparkSession,
        {split.region: bytes(split.centres) for split in forks.collect()},
    )

    @frees_memory
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            rows
            for batch in batches
            for rows in runs([batch.sort_by("region")], "region")
        ):
            yield from _assign_branches(
                rows, broadcast_centres.value[rows["region"][0].as_py()]
            ).to_batches()

    with_fallback = forking.withColumn(
        "drawn", bucket(F.col("branches"), "region", "key")
    )
    return with_fallback.mapInArrow(route, with_fallback.schema)


def _route_by_shuffle(forking: DataFrame, forks: DataFrame) -> DataFrame:
    """Assign branches by salting each region into groups of bounded size and replicating its centres to each group."""

    @frees_memory
    def route(rows: pa.Table, split: pa.Table) -> pa.Table:
        return (
            _assign_branches(rows, split["centres"][0].as_py()) if len(rows) else rows
        )

    salt_count = F.ceil(F.col("size") / _ROUTED_AT_ONCE).cast("int")
    salted = forking.withColumns(
        {
            "drawn": bucket(F.col("branches"), "region", "key"),
            "party": bucket(salt_count, "key"),
        }
    )
    replicas = forks.withColumn(
        "party", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted.groupBy("region", "party")
        .cogroup(replicas.groupBy("region", "party"))
        .applyInArrow(route, salted.schema)
    )


def _assign_branches(rows: pa.Table, centres: bytes) -> pa.Table:
    """Assign a region's rows to their nearest branch, or to the random ``drawn`` branch given fewer than two centres."""
    points = to_matrix(rows["vector"])
    cells = Cells(np.frombuffer(centres).reshape(-1, points.shape[1]))
    branch_paths = pa.array(
        [
            f"{rows['region'][0]}.{branch:03o}"
            for branch in range(rows["branches"][0].as_py())
        ]
    )
    regions = branch_paths.take(
        cells.nearest(points) if len(cells) > 1 else rows["drawn"]
    )
    return rows.set_column(
        rows.schema.get_field_index("region"), rows.field("region"), regions
    )
