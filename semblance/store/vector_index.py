"""The vector index: a keyed copy of a vector table, partitioned to minimize I/O for queries and updates.

It is an inverted file (IVF) index (Jégou et al., TPAMI 2011) with one partition per cell, or per group of neighbouring
cells while they are small. A directory table, bucketed by id, maps each id to its cell. A point lookup therefore reads
one bucket and one partition, a search reads the partitions of the cells it probes, and a sync rewrites the partitions
that lose or gain rows. Each index version references a directory version, so the two change atomically. An index with
labels also references its per-cell label counts, so a filtered search can skip cells with no matching rows.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from semblance.functions.vectors import is_valid_vector
from semblance.layout import EMBEDDING_DIM
from semblance.neighbors.census import Census
from semblance.neighbors.clustering import CENTRES_SCHEMA, Centres
from semblance.neighbors.probes import CellChoice, Probes
from semblance.neighbors.reach import make_range_probing
from semblance.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    get_latest_changes,
    with_null_change_order,
)
from semblance.operators.joins import (
    broadcast_if_small,
    fetch_by_keys,
    isin_filter,
    hint_sort_merge,
)
from semblance.operators.search import label_scope
from semblance.scratch import materialize
from semblance.sources.partitioned import KeyedTable, PartitionedTable
from semblance.sources.tables import Table, Version
from semblance.store.cell_layout import (
    CellAssignment,
    CellLayout,
    CellFitConfig,
    fit_and_assign_cells,
    cell_count,
    assign_nearest_cells,
    single_cell,
)
from semblance.store.cell_splits import (
    cells_to_split,
    split_cells,
    get_excess_rows_by_cell,
)
from semblance.store.vector_table import VectorTable

# Default reach for distance-based probing; see Probing.
DEFAULT_REACH = 0.45

# Lower bound on the default probe count, since the cells of a small index hold few vectors.
MIN_PROBES = 8

# Convergence threshold for a rebuild: the maximum fraction of vectors that would still change cells.
_REBUILD_TOLERANCE = 0.06

# At this multiple of the fitted row count, cells are twice as large as they would be after a refit.
_MAX_GROWTH_FACTOR = 4

_INDEX_SCHEMA = "image_id bigint, embedding array<float>, last_version bigint, last_step int, centre_id int, cell_id int"
_LABEL_COUNTS_SCHEMA = "cell_id int, centre_id int, label int, size bigint"

# A deleted id stays in the directory as a tombstone (null cell), so a late-arriving older change cannot restore it.
_ENTRY_COLUMNS = ["image_id", "cell_id", *CHANGE_ORDER_COLUMNS]
_SORT_COLUMNS = ["cell_id", "image_id"]


class _Moves(NamedTuple):
    """Materialized ``rows`` with their ``replaced`` directory entries, and incoming and outgoing counts per cell."""

    rows: DataFrame
    row_count: int
    entering: Counter[int]
    leaving: Counter[int]

    @classmethod
    def of(cls, rows: DataFrame) -> "_Moves":
        unpivoted = rows.selectExpr(
            "stack(2, cell_id, true, replaced.cell_id, false) AS (cell, enters)"
        )
        counts = (
            unpivoted.groupBy("cell")
            .agg(F.count_if("enters"), F.count_if(~F.col("enters")))
            .collect()
        )
        entering, leaving = (
            Counter({row.cell: row[i] for row in counts if row.cell is not None})
            for i in (1, 2)
        )
        return cls(rows, sum(row[1] for row in counts), entering, leaving)

    def applied_to(self, sizes: Sequence[int], layout: CellLayout) -> list[int]:
        new_sizes = Counter(dict(enumerate(sizes))) + self.entering - self.leaving
        return [new_sizes[cell] for cell in range(layout.cell_count)]


class Snapshot:
    """An immutable version of an index, unaffected by later syncs or rebuilds.

    Pass it to a search in place of a table of vectors to read only the partitions that the search needs.
    """

    def __init__(self, index: "VectorIndex", table_version: Version):
        self._index, self._stored = index, table_version
        self.version: int = table_version.number
        self.model_version: int | None = table_version.properties.get("model_version")
        self.row_count: int = table_version.properties.get("row_count", 0)
        self.layout = CellLayout(**table_version.properties.get("layout", {}))
        self._censuses: dict[str, Census] = {}

    @cached_property
    def vectors(self) -> DataFrame:
        """All rows, with ``image_id``, ``embedding``, the filter columns, ``centre_id`` and ``cell_id``."""
        return self._index.storage.read(self._stored).drop("last_step")

    @cached_property
    def centres(self) -> Centres:
        return self._first_centres(self.layout.centre_count)

    @property
    def centres_name(self) -> str:
        """An identifier for the centres. Versions with the same identifier have the same centres."""
        return ",".join(self._stored.properties.get("centres", ()))

    @cached_property
    def cell_sizes(self) -> list[int]:
        """The row count per cell, recorded on every commit to avoid a scan."""
        return self._stored.properties.get("cell_sizes") or _count_rows_per_cell(
            self.vectors, self.layout
        )

    @cached_property
    def label_counts(self) -> DataFrame:
        """The row count (``size``) per ``cell_id`` and ``label``, with the ``centre_id``. Recorded on every commit."""
        if parts := self._stored.properties.get("label_counts"):
            return self._index.label_counts.scan(
                parts, StructType.fromDDL(_LABEL_COUNTS_SCHEMA)
            )
        return materialize(_count_labels(self.vectors))

    @cached_property
    def label_census(self) -> Census:
        """The ``label_counts`` keyed by centre."""
        counts = self.label_counts.select(
            F.col("centre_id").alias("cell"), label_scope(), "size"
        )
        return Census(counts, self.layout.centre_count)

    def census(self, column: str = "cell_id") -> Census:
        """Return row counts by ``cell_id`` or ``centre_id``, which probing uses to skip empty cells."""
        if column not in self._censuses:
            sizes = np.array(self.cell_sizes, np.int64)
            if column == "centre_id":
                sizes = np.bincount(
                    [*range(self.layout.centre_count), *self.layout.overflow], sizes
                ).astype(np.int64)
            self._censuses[column] = Census.unscoped(self._index.spark, sizes)
        return self._censuses[column]

    def changes_since(self, version: int) -> DataFrame:
        """Return each ``image_id`` changed since ``version``, with its old (``before``) and new ``embedding``.

        A missing vector is null, and ids that still exist have a ``centre_id``. Only rewritten partitions are read.
        """
        storage = self._index.storage
        old_version = storage.version(version)
        before = storage.rewritten(old_version, self._stored).selectExpr(
            "image_id", "embedding AS before"
        )
        after = storage.rewritten(self._stored, old_version).select(
            "image_id", "embedding", "centre_id"
        )
        return after.join(hint_sort_merge(before), "image_id", "full").filter(
            "NOT embedding <=> before"
        )

    def in_cells(self, ids: Sequence[int], column: str = "cell_id") -> DataFrame:
        """Return the rows whose ``column``, either ``cell_id`` or ``centre_id``, is in ``ids``."""
        cells = ids if column == "cell_id" else self.layout.cells_around(ids)
        rows = self._index.storage.read_partitions(
            self.layout.folders(cells), self._stored
        ).drop("last_step")
        return (
            rows.filter(isin_filter("cell_id", cells))
            if self.layout.cells_per_folder > 1
            else rows
        )

    def lookup(self, ids: DataFrame) -> DataFrame:
        """Return the rows whose ``image_id`` is in ``ids``."""
        directory = self._index.directory
        directory_version = directory.version(self._stored.properties["directory"])
        entries = materialize(
            directory.matching(
                materialize(ids.select("image_id").distinct()), directory_version
            )
        )
        cells, entry_count = entries.agg(F.collect_set("cell_id"), F.count("*")).first()
        return fetch_by_keys(
            self.in_cells(cells), entries.select("image_id"), entry_count
        )

    def probes(self, count: int | None = None, all_copies: bool = False) -> Probes:
        """Return a strategy that probes ``count`` cells per query, by default the square root of the cell count.

        For a heavily duplicated vector, only the smallest ids are searched. Filtered searches may need ``all_copies``.
        """
        if count is not None and count < 1:
            raise ValueError("a search has to probe at least one cell")
        layout = self.layout
        count = count or max(MIN_PROBES, cell_count(self.layout.cell_count))
        if all_copies or not layout.heads or layout.spare_copies < 0:
            return Probes(self.centres, count)
        return Probes(self.probed_centres, count, layout.cell_count)

    def probing(self, reach: float = DEFAULT_REACH) -> CellChoice:
        """Return a strategy that probes all cells within ``reach``. A reach of 1 gives exact results."""
        return make_range_probing(self.centres, reach)

    @cached_property
    def probed_centres(self) -> Centres:
        """The ``centres``, followed by each heavily duplicated vector."""
        return self._first_centres(self.layout.centre_count + self.layout.heads)

    def _first_centres(self, count: int) -> Centres:
        properties = self._stored.properties
        if "centres" not in properties:
            return single_cell(self._index.spark, properties["dimension"])
        centres_df = self._index.centres.scan(
            properties["centres"], StructType.fromDDL(CENTRES_SCHEMA)
        )
        return Centres(
            centres_df.filter(F.col("number") < count), count, properties["dimension"]
        )


class VectorIndex:
    """A vector index stored in a folder. Updates are explicit and atomic.

    It tracks either a table, through ``sync``, or a change feed, through ``apply_changes``. Their
    version numbers are unrelated, so do not mix the two.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.storage = PartitionedTable(spark, folder)
        self.directory = KeyedTable(spark, f"{folder}/directory", ["image_id"])
        self.centres = Table(spark, f"{folder}/centres")
        self.label_counts = Table(spark, f"{folder}/label_counts")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def create(
        self,
        vectors: DataFrame,
        dimension: int = EMBEDDING_DIM,
        fit_config: CellFitConfig = CellFitConfig(),
    ) -> None:
        """Build the index if it does not exist. ``vectors`` must be valid; extra columns are stored for filtering."""
        if self.storage.latest() is None:
            self._build(
                with_null_change_order(vectors), dimension, fit_config, key="image_id"
            )

    def follow(self, source: VectorTable, seed: int = CellFitConfig.seed) -> None:
        """Create an empty index that ``sync`` updates from ``source``, if the index does not exist."""
        properties = {
            "key": "image_id",
            "dimension": source.storage.properties()["dimension"],
            "seed": seed,
        }
        schema = StructType.fromDDL(_INDEX_SCHEMA)
        self.directory.create(StructType([schema[name] for name in _ENTRY_COLUMNS]))
        self.storage.create(
            schema, source=source.storage.folder, directory=1, **properties
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, by default the latest."""
        return Snapshot(self, self.storage.version(version))

    def is_outgrown(self) -> bool:
        """Return whether the index has grown enough that a ``rebuild`` would halve the cell size."""
        properties = self.storage.properties()
        return properties.get("row_count", 0) > _MAX_GROWTH_FACTOR * properties.get(
            "fitted_rows", 0
        )

    def sync(self) -> None:
        """Sync the index with the source table's valid vectors, blocking until complete.

        Invalid vectors are written to ``quarantine``, and the previous vectors for their ids are removed from the index.
        The sync is incremental: only changes since the last sync are merged into the existing cells. Use
        ``rebalance`` to split cells that become oversized. Cells are fitted here only if none exist yet
        for the source's model version.
        """
        properties = self.storage.version().properties
        if "source" not in properties:
            raise ValueError(f"the index at {self.storage.folder} follows no table")
        source = VectorTable(self.spark, properties["source"])
        source_version = source.storage.latest()
        is_valid = is_valid_vector("embedding", properties["dimension"])
        if properties.get("source_version") == source_version.number:
            return
        sync_properties = {
            "source_version": source_version.number,
            "model_version": source_version.properties["model_version"],
        }
        if (
            properties.get("fitted_rows")
            and properties["model_version"] == sync_properties["model_version"]
        ):
            changes = materialize(
                source.changes_between(
                    source.storage.version(properties["source_version"]), source_version
                )
            )
            incoming = changes.filter(
                F.col("change_type").isin("insert", "update_postimage")
            )
            self._set_aside(incoming.filter(~is_valid), source_version.number)
            self.apply_changes(
                changes.withColumn("commit_version", F.lit(source_version.number)),
                **sync_properties,
            )
        else:
            incoming = source.read(source_version)
            self._set_aside(incoming.filter(~is_valid), source_version.number)
            self._build(
                with_null_change_order(incoming.filter(is_valid)),
                properties["dimension"],
                CellFitConfig(properties["seed"]),
                **sync_properties,
            )

    def apply_changes(self, change_feed: DataFrame, **properties) -> None:
        """Merge a change feed into the existing cells. Stale and duplicate changes are ignored.

        An id whose new vector is invalid is removed from the index, since its old vector is out of date. If
        the index has filter columns, the feed must include them.
        """
        version = self.storage.version()
        snapshot = Snapshot(self, version)
        directory_version = self.directory.version(version.properties["directory"])
        valid_embedding = F.when(
            is_valid_vector("embedding", version.properties["dimension"]),
            F.col("embedding"),
        )
        filter_columns = [
            name
            for name in version.schema.names
            if name not in StructType.fromDDL(_INDEX_SCHEMA).names
        ]
        assigned = assign_nearest_cells(
            get_latest_changes(change_feed, carry=filter_columns).withColumn(
                "embedding", valid_embedding
            ),
            snapshot.centres,
        )
        changes = self.directory.newer(
            materialize(assigned),
            directory_version,
            CHANGE_ORDER_COLUMNS,
            shown=["cell_id"],
        )
        moves = _Moves.of(changes)
        layout = snapshot.layout
        removed_copies = sum(moves.leaving[cell] for cell in layout.head_cells)
        self._move(
            moves,
            version,
            replace(layout, spare_copies=layout.spare_copies - removed_copies),
            **properties,
        )

    def keep_cells_small(self) -> None:
        """Run ``rebalance``, or ``rebuild`` if the index has exceeded its growth limit or a cell cannot be split."""
        if self.is_outgrown() or not self.rebalance():
            self.rebuild(accept_unsettled=True)

    def rebalance(self) -> bool:
        """Split cells with more than three times ``cell_count`` vectors. Return True if no oversized cells remain.

        This is a no-op if no cell is oversized. Otherwise each iteration scans the index once and rewrites the
        partitions that lose or gain vectors. Distinct vectors that clustering cannot separate stay in one cell until a
        ``rebuild`` splits them by id.
        """
        while True:
            version = self.storage.version()
            snapshot = Snapshot(self, version)
            properties = version.properties
            sizes = snapshot.cell_sizes
            layout = snapshot.layout
            if not (cells := cells_to_split(sizes, layout)):
                return True
            rows_to_split = self.storage.read_partitions(
                layout.folders(cells), version
            ).filter(isin_filter("cell_id", cells))
            assignment = CellAssignment(
                self.storage.read(version), layout, snapshot.probed_centres.table
            )
            split = split_cells(
                assignment,
                rows_to_split,
                sizes,
                properties["dimension"],
                properties["seed"],
            )
            replaced = F.struct(F.col("old_cell").alias("cell_id"))
            moves = _Moves.of(
                materialize(
                    split.rows.withColumn("replaced", replaced).drop("old_cell")
                )
            )
            remaining_excess = get_excess_rows_by_cell(
                moves.applied_to(sizes, split.layout), split.layout
            )
            if sum(remaining_excess.values()) >= sum(
                get_excess_rows_by_cell(sizes, layout).values()
            ):
                return False
            self._move(
                moves, version, split.layout, centres=self.centres.stage(split.centres)
            )

    def rebuild(self, accept_unsettled: bool = False) -> None:
        """Refit the cells to the current data, limiting each to three times ``cell_count`` vectors."""
        properties = self.storage.properties()
        tombstones = self.directory.read(
            self.directory.version(properties["directory"])
        ).filter("cell_id IS NULL")
        fit_config = CellFitConfig(
            properties["seed"], _REBUILD_TOLERANCE, accept_unsettled, hard_bound=True
        )
        self._build(
            self.storage.read().drop("centre_id", "cell_id"),
            properties["dimension"],
            fit_config,
            tombstones,
        )

    def _build(
        self,
        vectors: DataFrame,
        dimension: int,
        fit_config: CellFitConfig,
        deleted: DataFrame | None = None,
        **properties,
    ) -> None:
        row_count = vectors.count()
        rows, layout, centres = fit_and_assign_cells(
            vectors, (row_count, dimension), fit_config
        )
        parts = self.storage.stage_partitions(rows, layout.folder(), _SORT_COLUMNS)
        if deleted is None:
            self.directory.lay_out(rows.select(_ENTRY_COLUMNS), row_count)
        else:
            self.directory.replace(rows.select(_ENTRY_COLUMNS).unionByName(deleted))
        fit_properties = {
            "centres": self.centres.stage(centres),
            "dimension": dimension,
            "seed": fit_config.seed,
        }
        if "label" in rows.columns:
            properties["label_counts"] = self.label_counts.stage(_count_labels(rows))
        self._commit(
            parts,
            rows.schema,
            layout,
            _count_rows_per_cell(rows, layout),
            fitted_rows=row_count,
            **fit_properties,
            **properties,
        )

    def _move(
        self, moves: _Moves, version: Version, layout: CellLayout, **properties
    ) -> None:
        """Apply ``moves`` to ``version``, rewriting only the affected partitions and directory buckets."""
        partitions = layout.folders([*moves.entering, *moves.leaving])
        parts = self.storage.parts_outside(partitions, version)
        if partitions:
            moved_ids = broadcast_if_small(
                moves.rows.select("image_id"), moves.row_count
            )
            unchanged = self.storage.read_partitions(partitions, version).join(
                moved_ids, "image_id", "left_anti"
            )
            incoming = moves.rows.filter("cell_id IS NOT NULL").drop("replaced")
            staged_parts = self.storage.stage_partitions(
                unchanged.unionByName(incoming), layout.folder(), _SORT_COLUMNS
            )
            parts += staged_parts
            if "label" in version.schema.names:
                properties["label_counts"] = self._recount_labels(
                    version, partitions, staged_parts
                )
        self.directory.take(
            moves.rows, self.directory.version(version.properties["directory"])
        )
        sizes = moves.applied_to(Snapshot(self, version).cell_sizes, layout)
        self._commit(parts, version.schema, layout, sizes, **properties)

    def _recount_labels(
        self, version: Version, partitions: set[int], staged_parts: list[str]
    ) -> list[str]:
        """Stage ``label_counts`` with ``partitions`` replaced by ``staged_parts``, scanning only those parts."""
        snapshot = Snapshot(self, version)
        unchanged_counts = snapshot.label_counts.withColumn(
            "folder", snapshot.layout.folder()
        ).filter(~isin_filter("folder", partitions))
        new_counts = _count_labels(self.storage.scan(staged_parts, version.schema))
        return self.label_counts.stage(
            unchanged_counts.drop("folder").unionByName(new_counts).hint("rebalance")
        )

    def _commit(
        self,
        parts: list[str],
        schema: StructType,
        layout: CellLayout,
        sizes: list[int],
        **properties,
    ) -> None:
        """Commit ``parts`` with the latest directory version, which is not visible to index readers until then."""
        cell_properties = {
            "layout": asdict(layout),
            "cell_sizes": sizes,
            "row_count": sum(sizes),
        }
        self.storage.commit(
            parts,
            schema,
            directory=self.directory.version().number,
            **cell_properties,
            **properties,
        )

    def _set_aside(self, invalid_rows: DataFrame, source_version: int) -> None:
        """Quarantine invalid rows, unless a previous attempt at the same sync already did."""
        if self.quarantine.properties().get("source_version") != source_version:
            rows = invalid_rows.select(
                "image_id", "embedding", F.lit(source_version).alias("source_version")
            )
            self.quarantine.append(rows, source_version=source_version)


def _count_rows_per_cell(rows: DataFrame, layout: CellLayout) -> list[int]:
    counts = dict(rows.groupBy("cell_id").count().collect())
    return [counts.get(cell, 0) for cell in range(layout.cell_count)]


def _count_labels(rows: DataFrame) -> DataFrame:
    label = F.col("label").cast("int").alias("label")
    return rows.groupBy("cell_id", "centre_id", label).agg(F.count("*").alias("size"))
