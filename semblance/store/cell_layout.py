"""Assignment of an index's vectors to cells and partition directories.

There are about as many cells as vectors per cell. Most cells correspond to fitted centres. A heavily duplicated vector
could make one cell arbitrarily large, so its duplicates are excluded from the fit and assigned, in ascending id order,
to dedicated overflow cells. A search needs only the first of these, because ties are broken by the smaller id.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.neighbors.cells import Cells
from semblance.neighbors.clustering import SEARCH_TOLERANCE, Centres, fit_centres
from semblance.neighbors.probes import assign_cells
from semblance.operators.joins import broadcast_if_small, isin_filter, hint_sort_merge
from semblance.operators.ranking import number_rows
from semblance.scratch import materialize

# Consecutive cells share a partition directory until it holds roughly this many rows.
LEAST_FOLDER_ROWS = 256

_CELL_SORT_KEY = attrgetter("centre_id", "first_id")


@dataclass(frozen=True)
class CellFitConfig:
    """Options for fitting cells; see ``fit_centres``.

    With ``hard_bound`` there may be up to twice ``cell_count`` cells, and none holds more than three times
    ``cell_count`` vectors, even where the fit cannot balance them.
    """

    seed: int = 42
    tolerance: float = SEARCH_TOLERANCE
    accept_unsettled: bool = False
    hard_bound: bool = False


@dataclass(frozen=True)
class CellLayout:
    """The cells of an index: one per centre, followed by one overflow cell per entry of ``overflow``.

    Each entry is the centre nearest to that cell's vectors. The first ``heads`` overflow cells each hold the smallest
    ids of one heavily duplicated vector, and can represent the other overflow cells until they lose ``spare_copies`` rows.
    """

    centre_count: int = 1
    cells_per_folder: int = 1
    overflow: list[int] = field(default_factory=list)
    heads: int = 0
    spare_copies: int = 0

    @property
    def cell_count(self) -> int:
        return self.centre_count + len(self.overflow)

    @property
    def head_cells(self) -> range:
        return range(self.centre_count, self.centre_count + self.heads)

    @property
    def tail_cells(self) -> range:
        return range(self.centre_count + self.heads, self.cell_count)

    def home(self, overflow_cell: int) -> int:
        return self.overflow[overflow_cell - self.centre_count]

    def folder(self) -> Column:
        return F.expr(f"cell_id div {self.cells_per_folder}")

    def folders(self, cells: Iterable[int]) -> set[int]:
        return {cell // self.cells_per_folder for cell in cells}

    def cells_around(self, centres: Iterable[int]) -> list[int]:
        """Return the cells of the given centres, including their overflow cells."""
        selected = set(centres)
        return [
            *selected,
            *(
                cell
                for cell, centre in enumerate(self.overflow, self.centre_count)
                if centre in selected
            ),
        ]


class CellAssignment(NamedTuple):
    """Materialized ``rows`` with ``centre_id`` and ``cell_id``, their ``layout``, and the ``centres`` for probing."""

    rows: DataFrame
    layout: CellLayout
    centres: DataFrame


def cell_count(rows: int) -> int:
    """Return the square root of the row count, rounded up."""
    return math.isqrt(rows - 1) + 1 if rows else 0


def single_cell(spark: SparkSession, dimension: int) -> Centres:
    return Centres.of(spark, Cells(np.zeros((1, dimension))))


def fit_and_assign_cells(
    vectors_df: DataFrame, shape: tuple[int, int], config: CellFitConfig
) -> CellAssignment:
    """Fit cells to rows of ``image_id`` and ``embedding`` and assign each row. ``shape`` is (row count, dimension)."""
    (rows, dimension), target_size = shape, cell_count(shape[0])
    hashed_df = vectors_df.withColumn("family", F.xxhash64("embedding"))
    # Safe to collect: heavily duplicated vectors, like their overflow cells, number fewer than sqrt(rows).
    duplicate_counts = dict(
        hashed_df.groupBy("family")
        .count()
        .filter(2 * F.col("count") > 3 * target_size)
        .collect()
    )
    is_duplicate = isin_filter("family", duplicate_counts)
    training_rows = rows - sum(duplicate_counts.values())

    centre_count = (4 * target_size // 3 if config.hard_bound else target_size) - sum(
        math.ceil(size / (2 * target_size)) for size in duplicate_counts.values()
    )
    if training_rows:
        training_df = hashed_df.filter(~is_duplicate).selectExpr("embedding AS vector")
        options = {
            "tolerance": config.tolerance,
            "accept_unsettled": config.accept_unsettled,
        }
        centres = fit_centres(
            training_df,
            (training_rows, dimension),
            centre_count,
            config.seed,
            assign_cells,
            **options,
        )
    else:
        centres = single_cell(vectors_df.sparkSession, dimension)
    assigned_df = materialize(
        assign_nearest_cells(
            hashed_df.withColumn("family", F.when(is_duplicate, F.col("family"))),
            centres,
        )
    )

    layout = CellLayout(centres.count, max(1, LEAST_FOLDER_ROWS // max(target_size, 1)))
    if duplicate_counts or config.hard_bound:
        return assign_overflow_cells(
            assigned_df,
            layout,
            centres.table,
            target_size,
            3 * target_size if config.hard_bound else rows,
        )
    return CellAssignment(assigned_df.drop("family"), layout, centres.table)


def assign_nearest_cells(rows: DataFrame, centres: Centres) -> DataFrame:
    """Add the ``centre_id`` nearest to each ``embedding``, and that centre's own cell as ``cell_id``."""
    assigned_df = assign_cells(
        rows.withColumnRenamed("embedding", "vector"), centres, "centre_id"
    )
    return assigned_df.withColumnRenamed("vector", "embedding").withColumn(
        "cell_id", F.col("centre_id")
    )


def assign_overflow_cells(
    rows: DataFrame,
    base_layout: CellLayout,
    centres: DataFrame,
    target_size: int,
    max_size: int,
) -> CellAssignment:
    """Split each duplicate group (``family``), and a cell's other rows if over ``max_size``, into cells of twice ``target_size``."""
    spark = rows.sparkSession
    group_cols = ["centre_id", "family"]
    chunk_size = 2 * target_size
    sizes_df = rows.groupBy(group_cols).agg(
        F.min("image_id").alias("first_id"), F.count("*").alias("size")
    )
    groups = sorted(
        sizes_df.filter(f"family IS NOT NULL OR size > {max_size}").collect(),
        key=_CELL_SORT_KEY,
    )
    if not groups:
        return CellAssignment(rows.drop("family"), base_layout, centres)
    duplicate_groups = [group for group in groups if group.family is not None]
    chunks = [(group, 0) for group in duplicate_groups]
    chunks += [
        (group, n)
        for group in groups
        for n in range(1, math.ceil(group.size / chunk_size))
    ]
    chunk_cells = [
        (group.centre_id, group.family, n, cell)
        for cell, (group, n) in enumerate(chunks, base_layout.centre_count)
    ]
    cells = spark.createDataFrame(
        chunk_cells, "centre_id int, family bigint, piece bigint, extra_id int"
    )

    oversized_cells = [group.centre_id for group in groups if group.family is None]
    needs_split = F.col("family").isNotNull() | isin_filter(
        "centre_id", oversized_cells
    )
    ranked_df = number_rows(
        rows.filter(needs_split).select(*group_cols, "image_id"),
        group_cols,
        ["image_id"],
    )
    join_key = F.struct(*group_cols, "piece").alias("place")
    chunked_df = ranked_df.withColumn(
        "piece", F.expr(f"position div {chunk_size}")
    ).select("image_id", join_key)
    overflow_ids_df = chunked_df.join(
        broadcast_if_small(cells.select(join_key, "extra_id"), len(chunks), 64), "place"
    ).drop("place")
    split_df = rows.filter(needs_split).join(
        hint_sort_merge(overflow_ids_df), "image_id", "left"
    )
    split_df = materialize(
        split_df.withColumn("cell_id", F.coalesce("extra_id", "cell_id")).drop(
            "extra_id"
        )
    )

    head_centres_df = split_df.filter(
        isin_filter("image_id", [group.first_id for group in duplicate_groups])
    ).select("cell_id", "embedding")
    overflow = [group.centre_id for group, _ in chunks]
    layout = CellLayout(
        base_layout.centre_count,
        base_layout.cells_per_folder,
        overflow,
        len(duplicate_groups),
        -1 if oversized_cells else target_size,
    )
    return CellAssignment(
        rows.filter(~needs_split).unionByName(split_df).drop("family"),
        layout,
        centres.union(head_centres_df),
    )
