"""Distributed k-means over a table of vectors, using the same algorithm at any scale.

A sample of the table is split into regions, and each region's task initializes its share of the centres. The centres
are then refined by passes over the full table, in which each task emits one partial sum per cell. Unlike MLlib, the
result is independent of the table's partitioning, and neither the sample nor the centres have to fit on one machine.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.broadcasts import share
from semblance.functions.arrow import runs, to_bytes, to_lists, to_matrix
from semblance.functions.hashing import bucket, shuffle_key
from semblance.neighbors.cells import Cells
from semblance.neighbors.kmeans import (
    cluster_points,
    in_spatial_order,
    next_centres,
    count_successors,
    sum_by_key,
)
from semblance.neighbors.regions import split_into_regions
from semblance.operators.joins import hint_sort_merge
from semblance.scratch import materialize
from semblance.session import get_parallelism
from semblance.workers import frees_memory

CENTRES_SCHEMA = "number int, centre array<float>"

# Centres up to this total size are collected and broadcast. Larger sets are only accessed through joins.
CENTRE_BYTES = 64 << 20

# Cells are good enough to search once at most this fraction of the rows would still be reassigned.
SEARCH_TOLERANCE = 0.1

_SAMPLE_PER_CELL, _REGION_ROWS = 96, 1 << 14
_HELD_SUMS_BYTES = 128 << 20

# The first passes reseed empty cells, and also move small cells' centres into cells over _CROWDED times the mean size.
_RESEEDING_PASSES, _CROWDED = 6, 3.0


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class Centres:
    """A materialized table of ``count`` centres, numbered from 0."""

    table: DataFrame
    count: int
    dimension: int

    @classmethod
    def of(cls, spark: SparkSession, cells: Cells) -> "Centres":
        return cls(
            spark.createDataFrame(_to_centres_table(cells.centres, 0)).coalesce(1),
            *cells.centres.shape,
        )

    @cached_property
    def cells(self) -> Cells | None:
        """The centres as a single matrix, or None if there are too many to collect."""
        if self.count > max_collectable_centres(self.dimension):
            return None
        return Cells(
            to_matrix(self.table.toArrow().sort_by("number")["centre"], np.float64)
        )


# Adds a column with the given name that holds the number of the centre nearest to each row's vector.
Assign = Callable[[DataFrame, Centres, str], DataFrame]


class Seeds(NamedTuple):
    """Initial ``centres``, with ``moving`` as an upper bound on the fraction of rows that would still be reassigned."""

    centres: Centres
    moving: float


def max_collectable_centres(dimension: int) -> int:
    return max(1, CENTRE_BYTES // (8 * dimension))


def fit_centres(
    vectors: DataFrame,
    shape: tuple[int, int],
    count: int,
    seed: int,
    assign: Assign,
    tolerance: float = SEARCH_TOLERANCE,
    max_passes: int = 50,
    accept_unsettled: bool = False,
) -> Centres:
    """Fit ``count`` centres to a ``vector`` column whose ``shape`` is (rows, dimensions).

    Returns fewer centres if there are fewer than ``count`` distinct vectors. Nearby centres get nearby numbers.
    Iterates until the fraction of rows that are closer to another cell's mean than to their own is at most
    ``tolerance``. Raises ``ConvergenceError`` if that takes more than ``max_passes``, unless ``accept_unsettled``
    is set.
    """
    vectors = vectors.select("vector")
    centres, reassigned_fraction = seed_centres(vectors, shape, count, seed)
    if reassigned_fraction <= tolerance:
        return centres
    sums = _sum_cells(vectors, centres, None, assign)
    for step in range(max_passes):
        successor_counts = (
            count_successors(sums.half_sizes, _CROWDED)
            if step < _RESEEDING_PASSES
            else np.ones(centres.count, int)
        )
        check_convergence = step > 0 and (successor_counts == 1).all()
        new_centres = sums.centres(successor_counts)
        sums = _sum_cells(
            vectors, new_centres, centres if check_convergence else None, assign
        )
        if check_convergence and sums.moved <= tolerance * shape[0]:
            return centres
        centres = new_centres
    if accept_unsettled:
        return centres
    raise ConvergenceError(
        f"{centres.count} cells have not settled to within {tolerance} in {max_passes} passes"
    )


def seed_centres(
    vectors: DataFrame, shape: tuple[int, int], count: int, seed: int
) -> Seeds:
    """Initialize centres from a sample, reading the table once.

    This is the first stage of ``fit_centres``, and is sufficient when cells are only used to prune a search.
    """
    (row_count, dimension), fraction = shape, count * _SAMPLE_PER_CELL / shape[0]
    while (
        sample_size := (sample := _sample(vectors, min(fraction, 1), seed)).count()
    ) < count and fraction < 1:
        fraction *= 16
    regions, quotas = [""], np.array([min(count, sample_size)])
    if sample_size > _REGION_ROWS:
        sample = split_into_regions(sample, _REGION_ROWS, dimension)
        # Each region holds the sample for many cells, so this collects far fewer rows than there are centres.
        regions, *region_stats = zip(
            *sorted(
                sample.groupBy("region").agg(F.sum("copies"), F.count("*")).collect()
            )
        )
        quotas = _allocate_proportionally(count, *map(np.array, region_stats))
    id_ranges = {
        region: range(end - quota, end)
        for region, quota, end in zip(regions, quotas, np.cumsum(quotas))
    }

    @frees_memory
    def seed_region(group: pa.Table) -> pa.Table:
        ids = id_ranges[group["region"][0].as_py()]
        group = group.sort_by("key")
        cells, reassigned = cluster_points(
            to_matrix(group["vector"]), max(len(ids), 1), group["copies"].to_numpy()
        )
        seeded = _to_centres_table(
            in_spatial_order(cells).centres[: len(ids)], ids.start
        )
        return seeded.append_column("moving", pa.array(np.full(len(ids), reassigned)))

    groups = sample.repartition(
        min(len(regions), get_parallelism(vectors.sparkSession)), "region"
    ).groupBy("region")
    table = materialize(
        groups.applyInArrow(seed_region, f"{CENTRES_SCHEMA}, moving double")
    )
    centres = Centres(table.drop("moving"), int(quotas.sum()), dimension)
    return Seeds(
        centres, table.first().moving if fraction >= 1 and len(regions) == 1 else 1.0
    )


def nearest_cell(spark: SparkSession, cells: Cells, vector: Column | str) -> Column:
    """Return the nearest cell for each vector, or null for a null vector."""
    broadcast = share(spark, cells)

    @F.arrow_udf("int")
    @frees_memory
    def assign(column: pa.Array) -> pa.Array:
        is_null = column.is_null().to_numpy(zero_copy_only=False)
        cell_ids = np.zeros(len(column), np.int32)
        cell_ids[~is_null] = broadcast.value.nearest(to_matrix(column.drop_null()))
        return pa.array(cell_ids, mask=is_null)

    return assign(vector)


def assign_by_broadcast(rows: DataFrame, centres: Centres, name: str) -> DataFrame:
    """Implement ``Assign`` by broadcasting the centres, which must be small enough to collect."""
    return rows.withColumn(
        name, nearest_cell(rows.sparkSession, centres.cells, "vector")
    )


@dataclass(frozen=True)
class _CellSums:
    """Aggregates from one pass: a ``table`` of centres with the ``sums`` of each cell's halves, plus their sizes."""

    table: DataFrame
    dimension: int
    half_sizes: np.ndarray
    moved: int

    def centres(self, successor_counts: np.ndarray) -> Centres:
        """Compute the next centres from the output of ``count_successors``.

        The two centres of a split cell get consecutive numbers, which preserves the spatial order.
        """
        broadcast = share(
            self.table.sparkSession,
            (successor_counts, np.cumsum(successor_counts) - successor_counts),
        )
        dimension = self.dimension

        def update_centres(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, offsets = (
                    values[batch["number"].to_numpy()] for values in broadcast.value
                )
                half_sums = to_matrix(batch["sums"], np.float64).reshape(
                    len(batch), 2, -1
                )[:, :, :-1]
                centres = to_lists(
                    next_centres(to_matrix(batch["centre"]), half_sums, counts).astype(
                        np.float32
                    )
                )
                ids = (offsets[:, None] + np.arange(2))[np.arange(2) < counts[:, None]]
                yield pa.record_batch(
                    {"number": ids.astype(np.int32), "centre": centres}
                )

        return Centres(
            materialize(self.table.mapInArrow(update_centres, CENTRES_SCHEMA)),
            len(successor_counts),
            dimension,
        )


def _sum_cells(
    vectors: DataFrame, centres: Centres, prev_centres: Centres | None, assign: Assign
) -> _CellSums:
    """Aggregate each half of each cell: vector sum, row count, and number of rows reassigned since ``prev_centres``."""
    width = centres.dimension + 2

    @frees_memory
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: dict[int, np.ndarray] = {}
        for batch in batches:
            terms = np.column_stack(
                [to_matrix(batch["vector"]), np.ones(len(batch), "f4"), batch["moved"]]
            )
            for half, total in zip(*sum_by_key(batch["half"].to_numpy(), terms)):
                buffer.setdefault(half // 2, np.zeros((2, width)))[half % 2] += total
            if len(buffer) * 16 * width > _HELD_SUMS_BYTES:
                yield to_record_batch(buffer)
                buffer = {}
        if buffer:
            yield to_record_batch(buffer)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = runs(batches, "number")
        totals = (
            (
                group["number"][0].as_py(),
                to_matrix(group["sums"], np.float64).sum(axis=0),
            )
            for group in groups
        )
        return (to_record_batch(dict(chunk)) for chunk in batched(totals, 1024))

    def to_record_batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        halves = np.array([*sums.values()]).reshape(len(sums), 2, width)
        packed = {
            "number": np.array([*sums], np.int32),
            "sums": to_bytes(halves.reshape(len(sums), -1)),
        }
        return pa.record_batch(
            packed
            | {
                "sizes": to_lists(halves[:, :, -2]),
                "moved": halves[:, :, -1].sum(axis=1),
            }
        )

    rows = assign(vectors, centres, "number")
    rows = (
        assign(rows, prev_centres, "before")
        if prev_centres
        else rows.withColumn("before", F.col("number"))
    )
    half = 2 * F.col("number") + bucket(2, "vector")
    moved = (F.col("number") != F.col("before")).cast("float")
    schema = "number int, sums binary, sizes array<double>, moved double"
    partials = rows.select(
        "vector", half.alias("half"), moved.alias("moved")
    ).mapInArrow(compute_partial_sums, schema)
    merged = (
        partials.repartition("number")
        .sortWithinPartitions("number")
        .mapInArrow(merge_partial_sums, schema)
    )
    table = materialize(centres.table.join(hint_sort_merge(merged), "number", "left"))

    counts = (
        table.filter("sums IS NOT NULL").select("number", "sizes", "moved").toArrow()
    )
    half_sizes = np.zeros((centres.count, 2))
    half_sizes[counts["number"].to_numpy()] = to_matrix(counts["sizes"], np.float64)
    filled = table.select(
        "number", "centre", F.coalesce("sums", F.lit(bytes(16 * width))).alias("sums")
    )
    return _CellSums(
        filled, centres.dimension, half_sizes, int(counts["moved"].to_numpy().sum())
    )


def _sample(vectors: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample a fraction of the distinct vectors, each with a random ``key`` and its occurrence count in ``copies``."""
    keyed = vectors.withColumn(
        "key", F.shiftrightunsigned(shuffle_key(seed, "vector"), 2)
    )
    sampled = keyed.filter(F.col("key") <= int(fraction * 2**62)).groupBy("key")
    distinct = sampled.agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies")
    )
    return materialize(distinct.withColumn("region", F.lit("")))


def _allocate_proportionally(
    total: int, weights: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Split ``total`` into integer quotas proportional to ``weights``, each capped by its entry in ``most``."""
    quotas = np.zeros_like(most)
    while remaining := min(total, most.sum()) - quotas.sum():
        cum_weights = np.cumsum(weights * (quotas < most), dtype=np.float64)
        quotas = np.minimum(
            quotas
            + np.diff(
                np.round(cum_weights / cum_weights[-1] * remaining), prepend=0
            ).astype(np.int64),
            most,
        )
    return quotas


def _to_centres_table(centres: np.ndarray, first: int) -> pa.Table:
    ids = np.arange(first, first + len(centres), dtype=np.int32)
    return pa.table({"number": ids, "centre": to_lists(centres.astype(np.float32))})
