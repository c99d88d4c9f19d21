"""Inference and evaluation jobs for stored models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.functions.vectors import is_zero
from semblance.layout import CLASSES, TRAINING_CLASSES
from semblance.model import loss
from semblance.model.embedding import embed
from semblance.model.gallery import build_gallery, match_to_gallery, order_by_label
from semblance.model.registry import latest_versions
from semblance.model.separation import class_separation
from semblance.model.weights import (
    to_float64,
    latest_weights,
    load_recent_weights,
    stored_versions,
)
from semblance.operators.evaluation import list_overlap, precision_by_class
from semblance.operators.recommend import recommendation_lists
from semblance.operators.search import enrich_neighbors, knn_join
from semblance.scratch import materialize
from semblance.sources.dataset import Dataset
from semblance.store.workspace import Workspace

# Each model is under 2 MB in double precision.
_MODELS_PER_BROADCAST = 32


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each registered model."""
    return latest_versions(Dataset(spark, data_dir).table("model_versions"))


def embed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every image in both splits with its label and its embedding from the latest model."""
    data = Dataset(spark, data_dir)
    _, weights = latest_weights(data.table("model_weights"))
    return embed(data.images(spread=True), weights)


def inspect_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest gallery images, with captions, for the first test image of each class."""
    data = Dataset(spark, data_dir)
    _, weights = latest_weights(data.table("model_weights"))
    gallery = materialize(build_gallery(data.images("train"), weights))
    return order_by_label(
        match_to_gallery(
            materialize(build_gallery(data.images("test"), weights, 1)), gallery
        )
    )


def match_test_to_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the gallery table, and find the five nearest gallery images for every test image."""
    data = Dataset(spark, data_dir)
    gallery = Workspace.scratch(spark, "gallery").table("gallery")
    version, weights = latest_weights(data.table("model_weights"))
    gallery.replace(build_gallery(data.images("train"), weights), model_version=version)
    return match_to_gallery(
        materialize(embed(data.images("test", spread=True), weights)), gallery.read()
    )


def heldout_precision_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@5 of test images against train images for each trained and held-out class."""
    embeddings = materialize(embed_images(spark, data_dir))
    queries = embeddings.filter("split = 'test'").select("label", "embedding")
    labels = Dataset(spark, data_dir).labels("train").toDF("image_id", "neighbor_label")
    matches = enrich_neighbors(
        knn_join(queries, embeddings.filter("split = 'train'")), labels, "neighbor_id"
    )
    return precision_by_class(queries, matches).select(
        "label",
        F.col("label").isin(list(TRAINING_CLASSES)).alias("trained"),
        "queries",
        F.col("precision").alias("precision_at_5"),
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overlap in each image's five recommendations between the previous and latest models."""
    data = Dataset(spark, data_dir)
    models = load_recent_weights(data.table("model_weights"), 2)
    if len(models) < 2:
        return spark.createDataFrame(
            [], "image_id bigint, old_version int, new_version int, shared int"
        )
    images = materialize(data.images("train", spread=True).drop("label"))
    new_lists, old_lists = (
        recommendation_lists(materialize(embed(images, weights)))
        for weights in models.values()
    )
    version_cols = [
        F.lit(min(models)).alias("old_version"),
        F.lit(max(models)).alias("new_version"),
    ]
    return list_overlap(old_lists, new_lists).select(
        "image_id", *version_cols, "shared"
    )


def batch_similarity_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multi-similarity loss of the stored vectors for each class-balanced batch."""
    vectors = Dataset(spark, data_dir).labelled_vectors().filter(~is_zero("embedding"))
    return loss.multi_similarity_loss(loss.assign_batches(vectors, CLASSES))


def validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's loss on the test split, including held-out classes."""
    data = Dataset(spark, data_dir)
    weights_df = data.table("model_weights")
    batches = loss.assign_batches(data.images("test"), CLASSES)

    def evaluate_models(max_version: int) -> DataFrame:
        models = load_recent_weights(
            weights_df.filter(F.col("version").cast("int") <= max_version),
            _MODELS_PER_BROADCAST,
        )
        return loss.model_losses(
            batches, {version: to_float64(models[version]) for version in models}
        )

    return reduce(
        DataFrame.union,
        map(
            evaluate_models,
            stored_versions(weights_df)[::-_MODELS_PER_BROADCAST] or [0],
        ),
    )


def model_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latest model's class separation on the test split, for trained and for held-out classes."""
    data = Dataset(spark, data_dir)
    version, weights = latest_weights(data.table("model_weights"))
    embeddings = materialize(embed(data.images("test", spread=True), weights))
    class_groups = {
        "trained": TRAINING_CLASSES,
        "held_out": CLASSES[len(TRAINING_CLASSES) :],
    }
    metrics = [
        (version, name, *class_separation(embeddings, classes))
        for name, classes in class_groups.items()
    ]
    return spark.createDataFrame(
        metrics, "version int, classes string, accuracy double, gap double"
    )


def loss_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient of the latest model's loss over the full training set with respect to each weight."""
    data = Dataset(spark, data_dir)
    _, weights = latest_weights(data.table("model_weights"))
    return loss.loss_gradients(
        loss.assign_batches(data.images("train"), TRAINING_CLASSES), weights
    )
