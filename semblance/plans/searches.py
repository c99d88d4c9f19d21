"""Jobs that parse the request log or run vector and image similarity searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.functions.vectors import is_valid_vector, is_zero
from semblance.model.embedding import EMBEDDING_NOISE, embed
from semblance.model.weights import latest_weights
from semblance.neighbors.metrics import Euclidean
from semblance.operators import requests, search
from semblance.operators.pictures import read_png
from semblance.operators.recommend import lookup_embedding
from semblance.scratch import materialize
from semblance.sources.dataset import Dataset


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the request log into one typed row per request, including the requested ids."""
    return requests.parse_requests(Dataset(spark, data_dir).table("recommend_requests"))


def lookup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested id with its request count and indexed embedding (null if missing)."""
    dataset = Dataset(spark, data_dir)
    return lookup_embedding(
        requests.requests_per_image(dataset.table("recommend_requests", spread=True)),
        dataset.vectors(),
    )


def knn_join_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of each query vector by cosine distance, with their labels."""
    dataset = Dataset(spark, data_dir)
    queries_df = dataset.table("search_requests").selectExpr(
        "search_id", "query_vector AS embedding"
    )
    is_valid_nonzero = is_valid_vector("embedding") & ~is_zero("embedding")
    neighbors_df = search.knn_join(
        queries_df.filter(is_valid_nonzero),
        dataset.table("image_embeddings").filter(is_valid_nonzero),
    )
    labelled_df = search.enrich_neighbors(
        neighbors_df,
        dataset.labels("train").toDF("image_id", "neighbor_label"),
        "neighbor_id",
    )
    return labelled_df.select(
        "search_id", "rank", "neighbor_id", "neighbor_label", "distance"
    )


def similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact search for each request, applying its filters, result limit and column selection."""
    dataset = Dataset(spark, data_dir)
    return search.similarity_search(
        dataset.table("search_requests"), materialize(dataset.labelled_vectors())
    )


def search_by_picture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest catalogue images for each readable test PNG, embedding both with the latest model."""
    dataset = Dataset(spark, data_dir)
    _, weights = latest_weights(dataset.table("model_weights"))
    files_df = dataset.table("png_files", spread=True).filter(
        F.col("path").startswith("images/test/")
    )
    queries_df = embed(
        read_png(files_df)
        .filter("status = 'ok'")
        .selectExpr("image_id AS query_id", "pixels"),
        weights,
    )
    catalogue_df = embed(dataset.images("train", spread=True).drop("label"), weights)
    neighbors_df = search.knn_join(
        materialize(queries_df),
        materialize(catalogue_df),
        metric=Euclidean(EMBEDDING_NOISE),
    )
    return neighbors_df.withColumnRenamed("neighbor_id", "recommended_image_id")
