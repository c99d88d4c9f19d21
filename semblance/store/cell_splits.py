"""Incremental splitting of cells that updates have made oversized, without rebuilding the rest of the index.

Similar to SPFresh (Xu et al., SOSP 2023), new centres are fitted only to the oversized cells' vectors, and vectors that
are nearer to a new centre than to their current one are reassigned. All existing centres are retained, so none of them
gains a vector. Exact search requires every vector to be assigned to its nearest centre, so all are checked in a single
scan. Only those that move are materialized, shuffled and written.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.neighbors.clustering import Centres, fit_centres
from semblance.neighbors.probes import assign_cells
from semblance.operators.joins import broadcast_if_small, isin_filter
from semblance.scratch import materialize
from semblance.store.cell_layout import (
    CellAssignment,
    CellLayout,
    cell_count,
    assign_nearest_cells,
    assign_overflow_cells,
)

# A cell is oversized above this multiple of ``cell_count`` vectors. A rebuild enforces the same bound.
_OVERSIZE_FACTOR = 3


class _CellIdMapping(NamedTuple):
    """Old-to-new ids for the overflow cells ``kept`` from the index and those ``added`` by a split."""

    kept: dict[int, int]
    added: dict[int, int]


def get_excess_rows_by_cell(
    cell_sizes: Sequence[int], layout: CellLayout
) -> dict[int, int]:
    """Map each oversized cell to its row count above the limit. Overflow cells never grow, so they are skipped."""
    max_size = _OVERSIZE_FACTOR * cell_count(sum(cell_sizes))
    return {
        cell: size - max_size
        for cell, size in enumerate(cell_sizes[: layout.centre_count])
        if size > max_size
    }


def cells_to_split(cell_sizes: Sequence[int], layout: CellLayout) -> list[int]:
    """Return the oversized cells and their head cells, where newly added duplicates may belong."""
    candidates = layout.cells_around(get_excess_rows_by_cell(cell_sizes, layout))
    return sorted(cell for cell in candidates if cell < layout.head_cells.stop)


def split_cells(
    index: CellAssignment,
    oversized_df: DataFrame,
    cell_sizes: Sequence[int],
    dimension: int,
    seed: int,
) -> CellAssignment:
    """Recluster ``oversized_df``, the rows in the ``cells_to_split`` of an index with the given ``cell_sizes``.

    The result has the full layout and all centres, but only the rows that may have moved, each with its ``old_cell``.
    """
    old_layout = index.layout
    target_size = cell_count(sum(cell_sizes))
    split_ids = cells_to_split(cell_sizes, index.layout)
    hashed_df = oversized_df.withColumns(
        {"old_cell": F.col("cell_id"), "family": F.xxhash64("embedding")}
    )
    counts_df = hashed_df.groupBy("family").agg(
        F.count("*").alias("size"), F.max("cell_id").alias("last")
    )
    duplicate_counts = dict(
        counts_df.filter(
            f"2 * size > {3 * target_size} OR last >= {old_layout.centre_count}"
        )
        .drop("last")
        .collect()
    )
    is_duplicate = isin_filter("family", duplicate_counts)

    centres = Centres(
        index.centres.filter(F.col("number") < old_layout.centre_count),
        old_layout.centre_count,
        dimension,
    )
    if training_rows := sum(cell_sizes[cell] for cell in split_ids) - sum(
        duplicate_counts.values()
    ):
        training_df = hashed_df.filter(~is_duplicate).selectExpr("embedding AS vector")
        new_centres = _fit_dense_centres(
            training_df, (training_rows, dimension), target_size, seed
        )
        new_centres_df = new_centres.table.withColumn(
            "number", F.col("number") + centres.count
        )
        centres = Centres(
            materialize(centres.table.unionByName(new_centres_df)),
            centres.count + new_centres.count,
            dimension,
        )
    flagged_df = hashed_df.withColumn(
        "family", F.when(is_duplicate, F.col("family"))
    ).drop("centre_id", "cell_id")
    base_layout = CellLayout(centres.count, old_layout.cells_per_folder)
    split = assign_overflow_cells(
        materialize(assign_nearest_cells(flagged_df, centres)),
        base_layout,
        centres.table,
        target_size,
        sum(cell_sizes),
    )

    head_ids = _numbers(
        centres.count,
        sorted({*old_layout.head_cells} - {*split_ids}),
        split.layout.head_cells,
    )
    first_tail_id = centres.count + len(head_ids.kept) + len(head_ids.added)
    tail_ids = _numbers(first_tail_id, old_layout.tail_cells, split.layout.tail_cells)
    retained_ids = head_ids.kept | tail_ids.kept
    added_ids = head_ids.added | tail_ids.added
    reassigned_df, centre_by_cell = _reassign_rows(
        index.rows.filter(~isin_filter("cell_id", split_ids)),
        old_layout,
        cell_sizes,
        centres,
        retained_ids,
    )
    centre_by_cell |= {
        new_id: split.layout.home(cell) for cell, new_id in added_ids.items()
    }

    spare_copies = min(
        (
            source.spare_copies
            for source in (old_layout, split.layout)
            if source.overflow
        ),
        default=0,
    )
    overflow = [centre_by_cell[cell] for cell in sorted(centre_by_cell)]
    layout = replace(
        base_layout,
        overflow=overflow,
        heads=first_tail_id - centres.count,
        spare_copies=spare_copies,
    )
    retained_heads_df = _remap_ids(
        index.centres.filter(isin_filter("number", head_ids.kept)),
        "number",
        head_ids.kept,
    )
    probe_centres_df = _remap_ids(split.centres, "number", head_ids.added).unionByName(
        retained_heads_df
    )
    return CellAssignment(
        _remap_ids(split.rows, "cell_id", added_ids).unionByName(reassigned_df),
        layout,
        probe_centres_df,
    )


def _fit_dense_centres(
    vectors_df: DataFrame, shape: tuple[int, int], target_size: int, seed: int
) -> Centres:
    """Fit centres in dense regions, for cells of about ``target_size`` rows.

    The initial fit wastes centres on outliers, where they would split nothing and disturb every adjacent cell. Vectors
    in its undersized cells are therefore left to the existing centres, and the rest are refitted.
    """

    def fit(training_df: DataFrame, rows: int) -> Centres:
        centre_count = math.ceil(rows / target_size)
        return fit_centres(
            training_df,
            (rows, shape[1]),
            centre_count,
            seed,
            assign_cells,
            accept_unsettled=True,
        )

    initial_fit = fit(vectors_df, shape[0])
    assigned_df = materialize(assign_cells(vectors_df, initial_fit, "number"))
    dense_sizes = dict(
        assigned_df.groupBy("number")
        .count()
        .filter(2 * F.col("count") >= target_size)
        .collect()
    )
    return (
        fit(
            assigned_df.filter(isin_filter("number", dense_sizes)),
            sum(dense_sizes.values()),
        )
        if 0 < len(dense_sizes) < initial_fit.count
        else initial_fit
    )


def _reassign_rows(
    rows: DataFrame,
    layout: CellLayout,
    cell_sizes: Sequence[int],
    centres: Centres,
    id_mapping: dict[int, int],
) -> tuple[DataFrame, dict[int, int]]:
    """Return the rows affected by new ``centres`` or remapped overflow cell ids, and each overflow cell's centre.

    An overflow cell moves with its vectors if all go to one centre, as duplicates do. Otherwise reassigned rows leave it.
    """
    assigned_df = assign_nearest_cells(
        rows.withColumnsRenamed({"centre_id": "old_centre", "cell_id": "old_cell"}),
        centres,
    )
    is_remapped = isin_filter(
        "old_cell", [cell for cell, new_id in id_mapping.items() if cell != new_id]
    )
    moved_df = materialize(
        assigned_df.filter(is_remapped | F.expr("centre_id != old_centre")).drop(
            "old_centre"
        )
    )

    centre_by_cell = {cell: layout.home(cell) for cell in id_mapping}
    moved_by_cell = moved_df.filter(F.col("old_cell") >= layout.centre_count).groupBy(
        "old_cell"
    )
    for cell, count, min_centre, max_centre in moved_by_cell.agg(
        F.count("*"), F.min("centre_id"), F.max("centre_id")
    ).collect():
        if count == cell_sizes[cell] and min_centre == max_centre:
            centre_by_cell[cell] = min_centre
    lookup_rows = [
        (cell, centre, id_mapping[cell]) for cell, centre in centre_by_cell.items()
    ]
    lookup_df = rows.sparkSession.createDataFrame(
        lookup_rows, "old_cell int, centre_id int, extra_id int"
    ).coalesce(1)
    reassigned_df = moved_df.join(
        broadcast_if_small(lookup_df, len(lookup_rows)),
        ["old_cell", "centre_id"],
        "left",
    )
    reassigned_df = reassigned_df.withColumn(
        "cell_id", F.coalesce("extra_id", "cell_id")
    ).drop("extra_id")
    return reassigned_df, {
        id_mapping[cell]: centre for cell, centre in centre_by_cell.items()
    }


def _numbers(
    start_id: int, retained: Sequence[int], added: Sequence[int]
) -> _CellIdMapping:
    """Allocate consecutive ids from ``start_id``. A retained cell already in range keeps its id, and so its partition."""
    id_range = range(start_id, start_id + len(retained) + len(added))
    free_ids = iter(sorted({*id_range} - {*retained}))
    return _CellIdMapping(
        {cell: cell if cell in id_range else next(free_ids) for cell in retained},
        dict(zip(added, free_ids)),
    )


def _remap_ids(rows: DataFrame, column: str, id_mapping: dict[int, int]) -> DataFrame:
    changed_ids = [
        (old_id, new_id) for old_id, new_id in id_mapping.items() if old_id != new_id
    ]
    if not changed_ids:
        return rows
    lookup_df = rows.sparkSession.createDataFrame(
        changed_ids, f"{column} int, renumbered int"
    ).coalesce(1)
    joined_df = rows.join(
        broadcast_if_small(lookup_df, len(changed_ids)), column, "left"
    )
    return joined_df.withColumn(column, F.coalesce("renumbered", column)).select(
        rows.columns
    )
