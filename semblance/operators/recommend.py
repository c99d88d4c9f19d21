"""Recommend similar images using nearest-neighbor search over their embeddings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semblance.layout import NUM_RECOMMENDATIONS
from semblance.neighbors.descent import Descent
from semblance.neighbors.graph import approximate_graphs
from semblance.neighbors.join import nearest_neighbors, rank_neighbors
from semblance.neighbors.metrics import Euclidean, Metric
from semblance.neighbors.probes import CellChoice, Probes, find_neighbors, nearest_cells
from semblance.operators.joins import lookup
from semblance.operators.requests import explode_requested_ids
from semblance.operators.search import (
    Vectors,
    as_corpus,
    nearest_to,
    neighbors_by_label,
    select_vectors,
)
from semblance.scratch import materialize


def lookup_embedding(ids: DataFrame, vectors: Vectors) -> DataFrame:
    """Attach the ``embedding`` of each row's ``image_id``, or null if it has none."""
    if not isinstance(vectors, DataFrame):
        vectors = vectors.lookup(ids := materialize(ids))
    return ids.join(vectors.select("image_id", "embedding"), "image_id", "left")


def exclude_self(neighbor_lists: DataFrame, k: int) -> DataFrame:
    """Remove each ``image_id`` from its own ``neighbors`` and keep ``k``. Other ids with the same vector remain."""
    others = F.filter(
        "neighbors", lambda entry: entry["neighbor_id"] != F.col("image_id")
    )
    return neighbor_lists.withColumn("neighbors", F.slice(others, 1, k))


def recommendation_lists(
    vectors: Vectors, ids: DataFrame | None = None, **options
) -> DataFrame:
    """Run ``lists_for`` on all ``vectors``, or only on those in ``ids`` if given."""
    return lists_for(select_vectors(vectors, ids), vectors, **options)


def lists_for(
    asking: DataFrame,
    vectors: Vectors,
    k: int = NUM_RECOMMENDATIONS,
    within: str | None = None,
    metric: Metric = Euclidean(),
    probing: CellChoice = None,
) -> DataFrame:
    """Return each query's ``image_id`` and ``k`` nearest ``neighbors``, excluding itself. Ties go to the smaller id.

    ``asking`` holds the query rows, a subset of ``vectors``. ``within`` names an int column on which
    neighbors must match the query; it is included in the output.
    """
    if within:
        queries = as_queries(asking, k, within, F.array(within).alias("scopes"))
        corpus = as_corpus(vectors, probing, F.col(within).alias("scope"))
    else:
        queries = as_queries(asking, k)
        corpus = as_corpus(vectors, probing)
    return exclude_self(find_neighbors(queries, corpus, probing, metric), k)


def probed_neighbor_lists(
    index: Vectors, asking: DataFrame, probes: Probes, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the ``probed_cells`` (ascending) and the ``neighbors`` found in them for each index row in ``asking``.

    A list may have fewer than ``k`` neighbors.
    """
    queries = materialize(nearest_cells(as_queries(asking, k), probes))
    queries = queries.withColumn("probed_cells", F.sort_array("cells"))
    results = nearest_neighbors(
        queries, as_corpus(index, probes), probing=probes.chosen
    )
    return exclude_self(results, k)


def approximate_lists(
    vectors: DataFrame, k: int = NUM_RECOMMENDATIONS, descent: Descent = Descent()
) -> DataFrame:
    """Approximate ``recommendation_lists`` for a whole table using ``approximate_graphs``.

    Ids with fewer than ``k`` neighbors fall back to exact search.
    """
    *_, graph = approximate_graphs(
        vectors.selectExpr("image_id AS id", "embedding AS vector"), k, descent
    )
    complete_lists = links_to_neighbor_lists(graph.links).filter(
        F.array_size("neighbors") == k
    )
    complete_ids = graph.links.filter(F.col("rank") == k).selectExpr("id AS image_id")
    if complete_ids.count() == vectors.count():
        return complete_lists
    return complete_lists.union(
        recommendation_lists(
            vectors, vectors.select("image_id").subtract(complete_ids), k=k
        )
    )


def links_to_neighbor_lists(edges: DataFrame) -> DataFrame:
    """Aggregate the edges of a neighbor graph into sorted ``neighbors`` per ``image_id``."""
    entries = F.sort_array(F.collect_list(F.struct("distance", "neighbor_id")))
    return edges.groupBy(F.col("id").alias("image_id")).agg(entries.alias("neighbors"))


def recommend(vectors: Vectors, ids: DataFrame | None = None, **options) -> DataFrame:
    """Return ``recommendation_lists`` as rows of ``image_id``, ``rank``, ``recommended_image_id`` and ``distance``."""
    return rank_neighbors(
        recommendation_lists(vectors, ids, **options), "recommended_image_id"
    )


def recommend_for_bodies(vectors: Vectors, requests: DataFrame, **options) -> DataFrame:
    """Run ``recommend`` for every id in the JSON ``body`` of any request."""
    return recommend(vectors, explode_requested_ids(requests), **options)


def recommend_from_other_classes(
    vectors: Vectors,
    ids: DataFrame | None,
    classes: Sequence[int],
    k: int = 1,
    probing: CellChoice = None,
) -> DataFrame:
    """Recommend the ``k`` nearest images for each ``label`` in ``classes``, excluding the query image's own label."""
    other_labels = F.array_except(
        F.lit([*classes]).cast("array<int>"), F.array(F.col("label").cast("int"))
    )
    query_vectors = select_vectors(vectors, ids).withColumn(
        "label", F.explode(other_labels)
    )
    queries = query_vectors.selectExpr(
        "image_id",
        "label",
        "embedding AS vector",
        f"{k:d} AS k",
        "label AS filter_label",
    )
    return neighbors_by_label(queries, vectors, probing).withColumnRenamed(
        "neighbor_id", "recommended_image_id"
    )


def recommend_for_id(
    vectors: DataFrame, image_id: int, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend for a single id with a point lookup and one scan, considering only vectors of the same dimension."""
    is_query = F.col("image_id") == image_id
    query_vector = next(
        (row.embedding for row in vectors.filter(is_query).select("embedding").take(1)),
        None,
    )
    candidates = vectors.filter(
        ~is_query & (F.array_size("embedding") == len(query_vector))
        if query_vector
        else F.lit(False)
    )
    entries = F.struct("distance", F.col("image_id").alias("neighbor_id"))
    nearest = nearest_to(candidates, query_vector or [], k).agg(
        F.sort_array(F.collect_list(entries)).alias("neighbors")
    )
    neighbor_list = nearest.select(
        F.lit(image_id).cast("bigint").alias("image_id"), "neighbors"
    )
    return rank_neighbors(neighbor_list, "recommended_image_id")


def recommended_ids(neighbor_lists: DataFrame) -> DataFrame:
    """Replace ``neighbors`` with ``recommended_image_ids``, an array of only their ids."""
    return neighbor_lists.withColumn(
        "recommended_image_ids", F.col("neighbors.neighbor_id")
    ).drop("neighbors")


def update_recommendation_lists(
    previous_lists: DataFrame,
    vectors: DataFrame,
    changed_ids: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
    metric: Metric = Euclidean(),
) -> DataFrame:
    """Incrementally update ``previous_lists`` to ``recommendation_lists(vectors)``. ``changed_ids`` must be distinct.

    An unchanged id with no changed neighbors can only gain changed ids as new neighbors, so it is
    compared against those alone. All other lists are fully recomputed.
    """
    members = F.explode(
        F.array_append("neighbors.neighbor_id", F.col("image_id"))
    ).alias("member")
    change_flags = changed_ids.selectExpr("image_id AS member", "true AS is_touched")
    stale = lookup(
        previous_lists.select("image_id", members), change_flags, "member"
    ).filter("is_touched")
    reusable_lists = previous_lists.join(stale, "image_id", "left_anti").selectExpr(
        "image_id", "neighbors AS standing"
    )
    with_scope = vectors.join(
        changed_ids.selectExpr("image_id", "1 AS scope"), "image_id", "left"
    ).fillna({"scope": 0})
    current = materialize(with_scope.join(reusable_lists, "image_id", "left"))
    scopes = (
        F.when(F.col("standing").isNull(), F.lit([0, 1]))
        .otherwise(F.lit([1]))
        .alias("scopes")
    )
    queries = as_queries(current, k, "standing", scopes)
    corpus = as_corpus(current, None, F.col("scope"))
    results = nearest_neighbors(queries, corpus, metric)
    merged = F.coalesce(F.sort_array(F.concat("neighbors", "standing")), "neighbors")
    return exclude_self(results.select("image_id", merged.alias("neighbors")), k)


def as_queries(vectors: DataFrame, k: int, *extra_columns: Column | str) -> DataFrame:
    """Convert images to queries for the nearest-neighbor join, requesting ``k + 1`` to allow for the self-match."""
    return vectors.select(
        "image_id",
        F.col("embedding").alias("vector"),
        F.lit(k + 1).alias("k"),
        *extra_columns,
    )
