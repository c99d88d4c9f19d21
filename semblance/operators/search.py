"""Vector search over a table of ``image_id`` and ``embedding``."""

import json
from collections.abc import Sequence
from dataclasses import replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semblance.functions.vectors import euclidean_distance, is_valid_vector
from semblance.layout import EMBEDDING_DIM, NUM_RECOMMENDATIONS
from semblance.neighbors.block import NEIGHBORS_TYPE
from semblance.neighbors.census import Census
from semblance.neighbors.corpus import Corpus
from semblance.neighbors.join import nearest_neighbors, rank_neighbors
from semblance.neighbors.metrics import Cosine, Metric
from semblance.neighbors.probes import CellChoice, Probes, find_neighbors
from semblance.operators.joins import NARROW_ROW_BYTES, lookup, semi_join

_SEARCH_COLUMNS = ["query_vector", "num_results", "filter_image_id", "filter_label"]

# Sentinel scope for unlabelled vectors. Labels are bytes, so they have low cardinality and cannot collide with it.
_NO_LABEL = -(2**31)


class Indexed(Protocol):
    """A vector index that is stored by cell and supports lookup by id."""

    row_count: int

    @property
    def vectors(self) -> DataFrame: ...

    @property
    def label_census(self) -> Census: ...

    def census(self, column: str) -> Census: ...

    def in_cells(self, cell_ids: Sequence[int], column: str) -> DataFrame: ...

    def lookup(self, ids: DataFrame) -> DataFrame: ...


# A DataFrame requires a full scan; an index reads only the parts that are needed.
Vectors = DataFrame | Indexed


def select_vectors(vectors: Vectors, ids: DataFrame | None = None) -> DataFrame:
    """Return all rows, or only those whose ``image_id`` is in ``ids`` if it is given."""
    if isinstance(vectors, DataFrame):
        return vectors if ids is None else semi_join(vectors, ids, "image_id")
    return vectors.vectors if ids is None else vectors.lookup(ids)


def as_corpus(
    vectors: Vectors, probing: CellChoice, *scope_cols: Column
) -> DataFrame | Corpus:
    """Project vectors to the neighbour join's schema, with an index's cell ids and sizes where applicable."""
    cell_column = _cell_column(probing)
    cell_cols = [F.col(cell_column).alias("cell")] if probing else []
    columns = (
        F.col("image_id").alias("neighbor_id"),
        F.col("embedding").alias("vector"),
        *cell_cols,
        *scope_cols,
    )
    if isinstance(vectors, DataFrame) or not probing:
        return select_vectors(vectors).select(*columns)

    def read_cells(cell_ids: Sequence[int] | None) -> DataFrame:
        return (
            vectors.vectors
            if cell_ids is None
            else vectors.in_cells(cell_ids, cell_column)
        ).select(*columns)

    cell_stats = (
        vectors.census(cell_column)
        if isinstance(probing, Probes) and not scope_cols
        else None
    )
    return Corpus(read_cells, vectors.row_count, cell_stats)


def label_scope() -> Column:
    """Return ``label`` as the neighbour join's ``scope`` column, with a sentinel for null labels."""
    return F.coalesce("label", F.lit(_NO_LABEL)).cast("int").alias("scope")


def neighbors_by_label(
    queries: DataFrame,
    vectors: Vectors,
    probing: CellChoice = None,
    as_rows: bool = True,
) -> DataFrame:
    """Find each query's nearest neighbours among vectors matching its ``filter_label`` (null matches all).

    An index tracks which labels each cell contains, so non-matching cells are neither probed nor read.
    """
    corpus = as_corpus(vectors, probing, label_scope())
    filter_label = F.col("filter_label")
    if isinstance(vectors, DataFrame):
        labels = [
            label for (label,) in vectors.select(label_scope()).distinct().collect()
        ]
    else:
        labels = vectors.label_census.scopes
        if probing and _cell_column(probing) == "centre_id":
            corpus = replace(corpus, census=vectors.label_census)
    scopes = F.array_remove(F.array(filter_label), _NO_LABEL)
    scoped = queries.withColumn(
        "scopes",
        F.when(filter_label.isNull(), F.lit(labels).cast("array<int>")).otherwise(
            scopes
        ),
    )
    return find_neighbors(scoped.drop("filter_label"), corpus, probing, as_rows=as_rows)


def knn_join(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
    metric: Metric = Cosine(),
) -> DataFrame:
    """Replace each query's ``embedding`` with ``rank``, ``neighbor_id`` and ``distance`` of its ``k`` nearest vectors."""
    knn_queries = queries.withColumnRenamed("embedding", "vector").withColumn(
        "k", F.lit(k)
    )
    return rank_neighbors(
        nearest_neighbors(knn_queries, as_corpus(vectors, None), metric)
    )


def nearest_to(
    vectors: DataFrame, query: Sequence[float], k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the ``k`` rows nearest to ``query`` with their Euclidean ``distance``, in one scan without a shuffle."""
    query_literal = F.from_json(F.lit(json.dumps(list(query))), "array<double>")
    with_distance = vectors.withColumn(
        "distance", euclidean_distance("embedding", query_literal)
    )
    return with_distance.orderBy("distance", "image_id").limit(k)


def enrich_neighbors(
    neighbors: DataFrame, items: DataFrame, on: str, item_bytes: int = NARROW_ROW_BYTES
) -> DataFrame:
    """Left join ``items`` to ``neighbors``, matching the item's ``image_id`` to the join key ``on``."""
    return lookup(neighbors, items.withColumnRenamed("image_id", on), on, item_bytes)


def search_status(dimension: int = EMBEDDING_DIM) -> Column:
    """Return ``ok`` for a valid search, or the reason it is rejected."""
    is_bad_count = F.col("num_results") < 1
    return (
        F.when(~is_valid_vector("query_vector", dimension), "bad_vector")
        .when(is_bad_count, "bad_count")
        .otherwise("ok")
    )


def search_neighbors(
    searches: DataFrame,
    vectors: Vectors,
    probing: CellChoice = None,
    dimension: int = EMBEDDING_DIM,
    as_rows: bool = True,
) -> DataFrame:
    """Find the nearest neighbours of each valid search by Euclidean distance.

    A search has a ``query_vector``, ``num_results`` (five if null) and the equality filters
    ``filter_image_id`` and ``filter_label`` (null for no filter), which apply before top-k selection.
    Its other columns are passed through. ``vectors`` must have a ``label`` column.
    """
    extra_cols = searches.drop(*_SEARCH_COLUMNS).columns
    accepted = searches.filter(search_status(dimension) == "ok")
    filter_id = F.col("filter_image_id")
    filter_label = F.col("filter_label")

    # An id filter matches at most one candidate, so a plain join is enough.
    candidates = (
        vectors
        if isinstance(vectors, DataFrame)
        else vectors.lookup(accepted.select(filter_id.alias("image_id")))
    )
    items = candidates.select("image_id", "embedding", "label")
    id_searches = enrich_neighbors(
        accepted.filter(filter_id.isNotNull()), items, "filter_image_id", 4 * dimension
    )
    is_match = F.col("embedding").isNotNull() & (
        filter_label.isNull() | filter_label.eqNullSafe(F.col("label"))
    )
    neighbors = F.array(
        F.struct(euclidean_distance("query_vector", "embedding"), filter_id)
    ).cast(NEIGHBORS_TYPE)
    id_results = id_searches.select(
        *extra_cols, F.slice(neighbors, 1, is_match.cast("int")).alias("neighbors")
    )

    k = F.coalesce("num_results", F.lit(NUM_RECOMMENDATIONS)).alias("k")
    queries = accepted.filter(filter_id.isNull()).select(
        *extra_cols, F.col("query_vector").alias("vector"), k, filter_label
    )
    knn_results = neighbors_by_label(queries, vectors, probing, as_rows)
    return knn_results.unionByName(
        rank_neighbors(id_results) if as_rows else id_results
    )


def similarity_search(
    searches: DataFrame,
    vectors: DataFrame,
    probing: CellChoice = None,
    dimension: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return one row per ``search_id`` and result. ``embedding`` is null unless listed in ``result_columns``."""
    include_vector = F.coalesce(
        F.array_contains("result_columns", "embedding"), F.lit(False)
    )
    requests = searches.select(
        "search_id", include_vector.alias("wants_vector"), *_SEARCH_COLUMNS
    )
    results = search_neighbors(requests, vectors, probing, dimension).withColumnRenamed(
        "neighbor_id", "image_id"
    )
    results = results.withColumn(
        "fetched_id", F.when(F.col("wants_vector"), F.col("image_id"))
    )
    enriched = enrich_neighbors(
        results, vectors.select("image_id", "embedding"), "fetched_id", 4 * dimension
    )
    return enriched.select("search_id", "rank", "image_id", "distance", "embedding")


def search_responses(
    searches: DataFrame,
    vectors: Vectors,
    probing: CellChoice = None,
    dimension: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return one row per ``search_id`` with its ``status`` and, unless rejected, its ``image_ids``, nearest first."""
    results = search_neighbors(
        searches.select("search_id", *_SEARCH_COLUMNS),
        vectors,
        probing,
        dimension,
        as_rows=False,
    )
    accepted = results.selectExpr(
        "search_id", "'ok' AS status", "neighbors.neighbor_id AS image_ids"
    )
    rejected = searches.select(
        "search_id", search_status(dimension).alias("status")
    ).filter("status != 'ok'")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _cell_column(probing: CellChoice) -> str:
    return probing.column if isinstance(probing, Probes) else "centre_id"
