"""Reference gallery of a few labelled images per class, used to validate a model before release."""

from pyspark.sql import DataFrame

from semblance.functions.display import distance_caption
from semblance.layout import CLASSES
from semblance.model.embedding import EMBEDDING_NOISE, embed
from semblance.model.network import Weights
from semblance.neighbors.metrics import Cosine
from semblance.operators.sampling import first_n_per_class
from semblance.operators.search import enrich_neighbors, knn_join

GALLERY_PER_CLASS = 20


def build_gallery(
    images: DataFrame, weights: Weights, per_class: int = GALLERY_PER_CLASS
) -> DataFrame:
    """Return ``image_id``, ``label`` and ``embedding`` for the images with the lowest ids in each class."""
    return embed(
        first_n_per_class(images, CLASSES, per_class).select(
            "image_id", "label", "pixels"
        ),
        weights,
    )


def match_to_gallery(embeddings: DataFrame, gallery: DataFrame) -> DataFrame:
    """Return each image's five nearest gallery neighbors by cosine distance, one row per pair, with both labels."""
    queries = embeddings.selectExpr(
        "image_id AS query_id", "label AS query_label", "embedding"
    )
    labels = gallery.selectExpr("image_id", "label AS neighbor_label")
    matches = enrich_neighbors(
        knn_join(queries, gallery, metric=Cosine(EMBEDDING_NOISE)),
        labels,
        "neighbor_id",
    )
    return matches.select(
        "query_id", "query_label", "rank", "neighbor_id", "neighbor_label", "distance"
    )


def order_by_label(matches: DataFrame) -> DataFrame:
    """Add a ``caption`` to each gallery match and sort by query label for manual review."""
    caption = distance_caption("neighbor_id", "distance").alias("caption")
    captioned_matches = matches.select(
        "query_label", *matches.drop("query_label").columns, caption
    )
    return captioned_matches.orderBy("query_label", "query_id", "rank")
