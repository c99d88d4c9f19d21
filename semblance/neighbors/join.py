"""The k-nearest-neighbour join.

The row counts of both sides select one of four plans, all of which return the same result:

* A small corpus is broadcast, and the queries are processed in their existing partitions.
* A small query set is broadcast, and the corpus, or just the required cells, is scanned without a shuffle.
* Up to one block of queries is replicated to the corpus blocks that they probe, which shuffles both sides by cell.
* With more queries, the blocks are stored once, and each task reads those that its own queries probe.

When the corpus has cells, each query first searches the nearby ones to bound its k-th distance, and
then only the remaining cells within that bound. No plan materializes the candidate pairs as rows:
they exist only inside a task's matrix product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from semblance.broadcasts import share
from semblance.functions.arrow import (
    from_pairs,
    pack_vectors,
    slice_batches,
    to_bytes,
    to_lists,
    to_matrix,
    to_pairs,
)
from semblance.neighbors.block import NEIGHBORS_TYPE, Block, Matches
from semblance.neighbors.cells import Cells
from semblance.neighbors.clustering import max_collectable_centres, seed_centres
from semblance.neighbors.corpus import Corpus
from semblance.neighbors.kmeans import cluster_points
from semblance.neighbors.metrics import Euclidean, Metric
from semblance.neighbors.scan import ScannedCorpus
from semblance.neighbors.sweep import SweptCorpus
from semblance.neighbors.tiles import TiledCorpus
from semblance.neighbors.visits import MAX_BUFFERED_VISITS, Visits
from semblance.operators.folding import fold_partitions
from semblance.operators.joins import hint_sort_merge
from semblance.scratch import materialize
from semblance.session import get_max_collect_bytes
from semblance.workers import frees_memory

_QUERY_COLUMNS = ["vector", "k", "scopes", "cells"]

# Margins store one value per pair of cells, a 32 MB broadcast at this limit. They are skipped above it.
_MAX_CELLS_WITH_MARGINS = 2048
_SAMPLE_PER_CELL = 32

# The initial probe covers cells whose boundary is within this fraction of the query's distance to its own centre.
INITIAL_PROBE_FRACTION = 0.1

# Running up to this many queries costs no more than counting the corpus, so the count is skipped. The same applies
# to fewer queries than a stored corpus has cells, since they read only part of it.
_HANDFUL = 64

# Minimum number of query-row comparisons that justifies starting another task.
_PAIRS_PER_TASK = 1 << 22


@dataclass(frozen=True)
class Limits:
    """Size thresholds that select the join plan and bound per-task memory.

    Every Python worker on an executor deserializes its own copy of a broadcast and retains it while idle. A corpus
    is therefore broadcast only up to the block size that the other plans give a task.
    """

    corpus_broadcast_bytes: int = 32 << 20
    query_broadcast_bytes: int = 16 << 20
    block_bytes: int = 32 << 20
    cell_rows: int = 1024


DEFAULT_LIMITS = Limits()


class Probing(NamedTuple):
    """The cells that a corpus is already partitioned into, and how widely to probe them.

    A cell is searched if its boundary is within ``reach`` times the current k-th distance. At 1 the
    search is exact. Below 1 it is approximate, but neighbour lists are still full and no distance
    exceeds the true one by more than a factor of ``1 / reach``.
    """

    cells: Cells
    reach: float = 1.0

    @property
    def cell_count(self) -> int:
        return len(self.cells)


class ChosenCells(NamedTuple):
    """Explicit probing: the corpus has ``cell_count`` cells, and each query lists the distinct ``cells`` to search."""

    cell_count: int


class CellChooser(Protocol):
    """An alternative to ``Probing`` with its own cell selection plan. See ``_choose_cells`` for ``choose``'s output."""

    @property
    def cell_count(self) -> int: ...

    def choose(self, queries: DataFrame, metric: Metric) -> DataFrame: ...


CellUse = Probing | CellChooser | ChosenCells | None


class _Sizes(NamedTuple):
    queries: int
    largest_partition: int
    largest_k: int
    most_segments: int
    dimension: int
    corpus: int = 0


def nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame | Corpus,
    metric: Metric = Euclidean(),
    probing: CellUse = None,
    limits: Limits | None = None,
    as_rows: bool = False,
) -> DataFrame:
    """Find each query's ``neighbors``: structs of ``distance`` and ``neighbor_id``, sorted by distance and then id.

    ``queries`` must have ``vector`` and ``k`` (at least 1); its other columns are passed through. ``corpus`` must
    have ``neighbor_id`` and ``vector``, plus ``cell`` if ``probing`` is set. All vectors must be finite and of
    equal length. To filter the candidates, give the corpus an int ``scope`` and each query the distinct
    ``scopes`` that it may match. If ``k`` is unbounded, set ``as_rows`` to get the result in the format of
    ``rank_neighbors``: neighbour lists are then built only when the corpus is small enough to broadcast.

    Both inputs are read more than once, so ``materialize`` them if they are expensive to compute.
    """
    if isinstance(corpus, DataFrame):
        corpus = Corpus.of(corpus, probing.cell_count if probing else 1)
    scope, cell = F.col("scope"), F.col("cell") if probing else F.lit(0).alias("cell")
    if "scopes" not in queries.columns:
        queries, scope = queries.withColumn("scopes", F.array(F.lit(0))), F.lit(
            0
        ).alias("scope")
    corpus = corpus.transform(
        lambda df: df.select(F.col("neighbor_id").cast("bigint"), "vector", scope, cell)
    )
    sizes = _measure(queries, probing)
    limits = limits or DEFAULT_LIMITS
    row_bytes = 4 * sizes.dimension + 16
    can_broadcast_queries = (
        sizes.queries * (row_bytes + 16 * sizes.most_segments)
        <= limits.query_broadcast_bytes
    )
    skip_count_threshold = max(
        _HANDFUL, probing.cell_count if probing and corpus.count else 0
    )
    if not (can_broadcast_queries and 0 < sizes.queries <= skip_count_threshold):
        sizes = sizes._replace(
            corpus=sizes.queries and (corpus.count or corpus.read(None).count())
        )
        max_bytes = min(
            limits.corpus_broadcast_bytes, get_max_collect_bytes(queries.sparkSession)
        )
        if sizes.corpus * row_bytes <= (
            max_bytes if isinstance(probing, Probing | ChosenCells | None) else 0
        ):
            lists = _broadcast_corpus(queries, corpus, metric, probing, sizes, limits)
            return rank_neighbors(lists) if as_rows else lists

    if can_broadcast_queries:
        searcher = ScannedCorpus(corpus, probing.cell_count if probing else 1, metric)
    else:
        block_rows = max(1, limits.block_bytes // (4 * sizes.dimension))
        if probing is None:
            # A query is replicated to every block of a cell, so at scale small cells matter more than margins.
            cell_count = max(
                _cell_count(sizes, limits), sizes.corpus // (2 * block_rows)
            )
            assigned, probing = _cluster_distributed_corpus(
                corpus.read(None), metric, sizes, cell_count
            )
            corpus = Corpus.of(assigned, probing.cell_count)
        # With at most one block of queries, replicating them to every block yields about as many rows as the corpus.
        searcher_cls = TiledCorpus if sizes.queries <= block_rows else SweptCorpus
        searcher = searcher_cls(
            corpus, probing.cell_count, sizes.largest_k, block_rows, metric
        )
    numbered, matches = _search(queries, searcher, probing, sizes)
    if as_rows:
        return numbered.join(hint_sort_merge(matches.drop("k")), "query_no").drop(
            "query_no"
        )
    lists = matches.groupBy("query_no").agg(
        F.sort_array(F.collect_list(F.struct("distance", "neighbor_id")))
    )
    joined = numbered.join(
        hint_sort_merge(lists.toDF("query_no", "neighbors")), "query_no", "left"
    )
    return joined.withColumn(
        "neighbors", F.coalesce("neighbors", F.array().cast(NEIGHBORS_TYPE))
    ).drop("query_no")


def rank_neighbors(lists: DataFrame, name: str = "neighbor_id") -> DataFrame:
    """Explode ``neighbors`` into rows with a 1-based ``rank``, the neighbour's id as ``name``, and ``distance``."""
    keys = lists.drop("neighbors").columns
    entries = lists.select(*keys, F.posexplode_outer("neighbors")).filter(
        "pos IS NOT NULL"
    )
    return entries.select(
        *keys,
        (F.col("pos") + 1).alias("rank"),
        F.col("col.neighbor_id").alias(name),
        "col.distance",
    )


def _measure(queries: DataFrame, probing: CellUse) -> _Sizes:
    cells = (
        F.array_size("cells")
        if isinstance(probing, ChosenCells)
        else F.lit(probing.cell_count if probing else 1)
    )
    aggregates = (
        F.count("*"),
        F.min("k"),
        F.max("k"),
        F.max(F.array_size("scopes").cast("bigint") * cells),
    )
    partition_stats = queries.groupBy(
        F.spark_partition_id(), F.array_size("vector")
    ).agg(*aggregates)
    _, lengths, counts, min_k, max_k, segments = zip(
        *partition_stats.collect() or [(0, 1, 0, 1, 1, 0)]
    )
    if len(set(lengths)) > 1 or min(min_k) < 1:
        raise ValueError("queries need equally long vectors and a k of at least 1")
    return _Sizes(sum(counts), max(counts), max(max_k), max(segments), lengths[0])


def _broadcast_corpus(
    queries: DataFrame,
    corpus: Corpus,
    metric: Metric,
    probing: Probing | ChosenCells | None,
    sizes: _Sizes,
    limits: Limits,
) -> DataFrame:
    spark = queries.sparkSession
    passthrough = queries.drop(*_QUERY_COLUMNS).schema
    if not sizes.corpus:
        return queries.select(
            *passthrough.names, F.array().cast(NEIGHBORS_TYPE).alias("neighbors")
        )
    rows = corpus.read(None).toArrow()
    vectors = to_matrix(rows["vector"])
    cell_ids = rows["cell"].to_numpy()
    if probing is None:
        probing, cell_ids = _cluster_local_corpus(
            metric.points(vectors), _cell_count(sizes, limits)
        )
    cell_count = probing.cell_count
    segments = rows["scope"].to_numpy().astype(np.int64) * cell_count + cell_ids
    broadcast = share(
        spark,
        (
            Block(
                rows["neighbor_id"].to_numpy(), vectors, segments, metric, sizes.queries
            ),
            probing,
        ),
    )

    @frees_memory
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, probing = broadcast.value
        is_two_phase = isinstance(probing, Probing)
        for batch in slice_batches(batches, max(1, MAX_BUFFERED_VISITS // cell_count)):
            query_vectors = to_matrix(batch["vector"])
            k = batch["k"].to_numpy()
            scopes = to_pairs(batch["scopes"])
            points = metric.points(query_vectors, asking=True)
            near = (
                probing.cells.around(points, INITIAL_PROBE_FRACTION)
                if is_two_phase
                else to_pairs(batch["cells"])
            )
            matches = block.search(
                query_vectors,
                k,
                Visits(near, scopes, cell_count, k),
                Matches().radius(k),
            )
            if is_two_phase:
                radius = matches.radius(k)
                far = probing.cells.within(
                    points, probing.reach * metric.point_radius(radius), near
                )
                matches = matches.merge(
                    block.search(
                        query_vectors, k, Visits(far, scopes, cell_count, k), radius
                    ),
                    k,
                )
            yield batch.append_column("neighbors", matches.lists(len(k))).select(
                [*passthrough.names, "neighbors"]
            )

    task_count = min(
        spark.sparkContext.defaultParallelism,
        sizes.queries * sizes.corpus // _PAIRS_PER_TASK,
    )
    if sizes.largest_partition * task_count > 1.5 * sizes.queries:
        queries = queries.repartition(task_count)
    return queries.mapInArrow(
        search,
        StructType([*passthrough, *StructType.fromDDL(f"neighbors {NEIGHBORS_TYPE}")]),
    )


def _search(
    queries: DataFrame,
    corpus: ScannedCorpus | TiledCorpus,
    probing: CellUse,
    sizes: _Sizes,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries' passthrough columns and their ranked neighbours, both keyed by ``query_no``."""
    payload = F.struct(
        F.monotonically_increasing_id().alias("query_no"),
        *queries.drop(*_QUERY_COLUMNS).columns,
    )
    search_columns = [name for name in _QUERY_COLUMNS if name in queries.columns]
    numbered = queries.withColumn("own", payload).select(
        "own", "own.query_no", *search_columns
    )
    if probing is None or isinstance(probing, ChosenCells):
        cells = F.col("cells") if probing else F.array(F.lit(0))
        vector = (
            pack_vectors("vector")
            if isinstance(corpus, TiledCorpus)
            else F.col("vector")
        )
        numbered = materialize(
            numbered.withColumns(
                {"vector": vector, "radius": F.lit(np.inf), "cells": cells}
            )
        )
        return numbered.select("own.*"), _merge_top_k(corpus.search(numbered), sizes)

    broadcast = (
        share(queries.sparkSession, probing) if isinstance(probing, Probing) else None
    )
    select_cells = partial(_choose_cells, broadcast) if broadcast else probing.choose
    probed = select_cells(numbered, corpus.metric)
    if broadcast and isinstance(corpus, SweptCorpus):
        return probed.select("own.*"), _merge_top_k(
            corpus.search(probed, broadcast), sizes
        )
    initial_matches = materialize(_merge_top_k(corpus.search(probed), sizes))
    radii = initial_matches.filter("rank = k").selectExpr(
        "query_no", "distance AS radius"
    )
    bounded = (
        probed.drop("own", "radius")
        .join(hint_sort_merge(radii), "query_no", "left")
        .fillna(np.inf, "radius")
    )
    extra_matches = corpus.search(select_cells(bounded, corpus.metric))
    return probed.select("own.*"), _merge_top_k(
        initial_matches.drop("rank").unionByName(extra_matches), sizes
    )


def _choose_cells(probing: Broadcast, queries: DataFrame, metric: Metric) -> DataFrame:
    """Add the ``cells`` that each query searches next, and a ``radius`` that bounds its k-th distance.

    Queries that already have both columns have completed the initial probe, and are dropped if no other
    cell is in range. The result is materialized, which also keeps each ``query_no`` stable.
    """
    is_initial_probe = "cells" not in queries.columns
    probe_schema = StructType.fromDDL("vector binary, radius double, cells array<int>")
    passthrough = queries.drop(*probe_schema.names).schema

    @frees_memory
    def select_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, reach = probing.value
        for batch in slice_batches(batches, max(1, MAX_BUFFERED_VISITS // len(cells))):
            vectors = to_matrix(batch["vector"])
            points = metric.points(vectors, asking=True)
            if is_initial_probe:
                radius, (query, cell) = np.full(len(points), np.inf), cells.around(
                    points, INITIAL_PROBE_FRACTION
                )
            else:
                radius = batch["radius"].to_numpy()
                query, cell = cells.within(
                    points,
                    reach * metric.point_radius(radius),
                    to_pairs(batch["cells"]),
                )
            selected_cells = from_pairs(query, cell.astype(np.int32), len(points))
            columns = [
                *batch.select(passthrough.names).columns,
                to_bytes(vectors),
                pa.array(radius),
                selected_cells,
            ]
            output = pa.record_batch(columns, passthrough.names + probe_schema.names)
            yield output if is_initial_probe else output.take(np.unique(query))

    return materialize(
        queries.mapInArrow(select_cells, StructType([*passthrough, *probe_schema]))
    )


def _merge_top_k(candidates: DataFrame, sizes: _Sizes) -> DataFrame:
    """Merge the candidates from all tasks, keeping each query's ``k`` nearest with their ``rank``."""
    rank = F.row_number().over(
        Window.partitionBy("query_no").orderBy("distance", "neighbor_id")
    )
    ranked = candidates.select(
        "query_no", "k", rank.alias("rank"), "neighbor_id", "distance"
    )
    # The literal bound lets Spark apply the limit before the shuffle too.
    return ranked.filter(f"rank <= k AND rank <= {sizes.largest_k}")


def _cell_count(sizes: _Sizes, limits: Limits) -> int:
    return max(1, min(sizes.corpus // limits.cell_rows, _MAX_CELLS_WITH_MARGINS))


def _cluster_local_corpus(points: np.ndarray, count: int) -> tuple[Probing, np.ndarray]:
    """Cluster a corpus on the driver before broadcasting it. Return the cells with margins and each point's cell."""
    sample = points[
        np.random.default_rng(0).permutation(len(points))[: count * _SAMPLE_PER_CELL]
    ]
    cells, _ = cluster_points(sample, count, np.ones(len(sample)))
    cell_ids = cells.nearest(points)
    return (
        Probing(Cells(cells.centres, cells.measure_margins(points, cell_ids))),
        cell_ids,
    )


def _cluster_distributed_corpus(
    corpus: DataFrame, metric: Metric, sizes: _Sizes, count: int
) -> tuple[DataFrame, Probing]:
    """Assign each corpus row a ``cell``. Return the assigned rows and the cells with their margins.

    The cells are only used to prune the search, so their centres are seeded but not run to convergence, and their
    number is capped at what can be broadcast.
    """

    @F.arrow_udf("array<float>")
    def to_points(vectors: pa.Array) -> pa.Array:
        return to_lists(metric.points(to_matrix(vectors)))

    sc = corpus.sparkSession.sparkContext
    dimension = metric.points(np.ones((1, sizes.dimension), "f4")).shape[1]
    points = corpus.select(
        "vector"
        if isinstance(metric, Euclidean)
        else to_points("vector").alias("vector")
    )
    cells = seed_centres(
        points,
        (sizes.corpus, dimension),
        min(count, max_collectable_centres(dimension)),
        0,
    ).centres.cells
    broadcast = share(corpus.sparkSession, cells)

    @frees_memory
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            cell_ids = pa.array(broadcast.value.nearest(metric.points(vectors)))
            yield batch.set_column(1, "vector", to_bytes(vectors)).set_column(
                3, "cell", cell_ids
            )

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield broadcast.value.measure_margins(
                metric.points(to_matrix(batch["vector"])), batch["cell"].to_numpy()
            )

    assigned = materialize(
        corpus.mapInArrow(
            assign_cells, "neighbor_id bigint, vector binary, scope int, cell int"
        )
    )
    if len(cells) > _MAX_CELLS_WITH_MARGINS:
        return assigned, Probing(cells)
    task_count = sc.defaultParallelism
    initial_margins = np.full((len(cells), len(cells)), np.inf)
    margins = fold_partitions(
        assigned.coalesce(task_count),
        task_count,
        compute_margins,
        initial_margins,
        np.minimum,
    )
    return assigned, Probing(Cells(cells.centres, margins))
