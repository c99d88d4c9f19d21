"""Point-in-time recommendations, computed for all requested days in one search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semblance.layout import NUM_RECOMMENDATIONS
from semblance.neighbors.join import nearest_neighbors, rank_neighbors
from semblance.operators.joins import lookup
from semblance.operators.recommend import as_queries, exclude_self, recommend
from semblance.operators.search import as_corpus
from semblance.scratch import materialize


def recommend_as_of(
    history: DataFrame, requests: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Run ``recommend`` per ``request_day`` and ``image_id`` against the ``daily_history`` vectors valid that day.

    Most vectors rarely change, so each version (``state``) of a requested image is searched once
    against the versions of all days. The resulting shortlist is then filtered to the entries valid on
    each day. Only requests left with too few candidates fall back to a per-day search.
    """
    requests = materialize(requests.select("request_day", "image_id").distinct())
    days = requests.selectExpr("unix_date(request_day) AS day")
    first_day, last_day = days.selectExpr(
        "nvl(min(day), 0)", "nvl(max(day), 0)"
    ).collect()[0]
    levels = (last_day - first_day).bit_length()
    valid_until = F.unix_date("valid_until")
    periods = history.select(
        "image_id",
        "embedding",
        F.greatest(F.unix_date("valid_from") - first_day, F.lit(0)).alias("start"),
        F.when(valid_until <= last_day, valid_until - first_day)
        .otherwise(1 << levels)
        .alias("stop"),
    )
    # Number versions in image_id order so that tie-breaking by version matches tie-breaking by id.
    ordered = periods.filter("start < stop").orderBy("image_id")
    versions = materialize(ordered.withColumn("state", F.monotonically_increasing_id()))

    with_day_offset = requests.withColumn("day", F.unix_date("request_day") - first_day)
    versioned_requests = with_day_offset.join(
        versions.drop("embedding"), "image_id"
    ).filter("start <= day AND day < stop")
    shortlist_results = materialize(
        _pick_from_shortlists(versioned_requests, versions, k)
    )
    fallback_results = _search_days(
        shortlist_results.filter("NOT is_settled"), versions, levels, k
    )
    neighbor_lists = (
        shortlist_results.filter("is_settled")
        .select(fallback_results.columns)
        .union(fallback_results)
    )
    return rank_neighbors(
        neighbor_lists.select("request_day", "image_id", "neighbors"),
        "recommended_image_id",
    )


def _pick_from_shortlists(
    requests: DataFrame, versions: DataFrame, k: int
) -> DataFrame:
    """Add the shortlisted ``neighbors`` valid on each request's day. ``is_settled`` flags complete results."""
    shortlist_size = 2 * k + 2
    version_vectors = versions.selectExpr("state AS image_id", "embedding")
    candidates = recommend(
        version_vectors, requests.selectExpr("state AS image_id"), k=shortlist_size
    )
    periods = versions.selectExpr(
        "state AS recommended_image_id", "image_id AS neighbor_id", "start", "stop"
    )
    shortlists = (
        lookup(candidates, periods, "recommended_image_id")
        .groupBy(F.col("image_id").alias("state"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("distance", "neighbor_id", "start", "stop"))
            ).alias("shortlist")
        )
    )
    valid = F.filter(
        "shortlist",
        lambda entry: (entry["start"] <= F.col("day")) & (F.col("day") < entry["stop"]),
    )
    neighbors = F.transform(
        F.slice(valid, 1, k), lambda entry: entry.dropFields("start", "stop")
    )
    is_complete = (F.array_size("neighbors") == k) | (
        F.array_size("shortlist") < shortlist_size
    )
    results = requests.join(shortlists, "state").withColumn("neighbors", neighbors)
    return results.select(
        "request_day",
        "day",
        "image_id",
        "state",
        "neighbors",
        is_complete.alias("is_settled"),
    )


def _search_days(
    requests: DataFrame, versions: DataFrame, levels: int, k: int
) -> DataFrame:
    """Search only the versions that are valid on each request's day.

    Days are indexed by a segment tree with intervals of 1, 2, 4, ... days, numbered like a binary heap:
    the root is 1, and the children of n are 2n and 2n + 1. Each version is assigned to the few nodes
    that cover its validity period, and each query searches the nodes that contain its day.
    """
    day_nodes = F.array(
        *[
            F.shiftright(F.col("day") + (1 << levels), level)
            for level in range(levels + 1)
        ]
    )
    with_vectors = requests.join(versions.select("state", "embedding"), "state")
    queries = as_queries(with_vectors, k, "request_day", day_nodes.alias("scopes"))
    corpus = as_corpus(
        versions, None, F.explode(_covering_intervals(levels)).alias("scope")
    )
    return exclude_self(nearest_neighbors(materialize(queries), corpus), k)


def _covering_intervals(levels: int) -> Column:
    """Return the minimal set of segment tree nodes that exactly covers the days in ``[start, stop)``.

    At each level, these are the nodes within the range whose sibling is not fully within it.
    """
    nodes = []
    for level in range(levels + 1):
        low = f"shiftright(start + {(1 << levels) + (1 << level) - 1}, {level})"
        high = f"shiftright(stop + {1 << levels}, {level})"
        nodes.append(f"IF({low} < {high} AND ({low} & 1) = 1, {low}, NULL)")
        nodes.append(f"IF({low} < {high} AND ({high} & 1) = 1, {high} - 1, NULL)")
    return F.array_compact(F.expr(f"array({', '.join(nodes)})"))
