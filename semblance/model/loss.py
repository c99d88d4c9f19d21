"""Multi-similarity loss, computed from stored embeddings or from a forward pass of the network.

See Wang et al., "Multi-Similarity Loss with General Pair Weighting for Deep Metric Learning",
CVPR 2019. The loss depends on all pairs in a batch, so each batch must stay in one partition.
A batch holds a fixed number of images per class, regardless of table size.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.functions.arrow import runs, to_matrix
from semblance.model import network
from semblance.model.network import SHAPES, Weights
from semblance.model.weights import flatten, to_float64, unflatten
from semblance.operators.folding import fold_partitions
from semblance.operators.joins import hint_sort_merge
from semblance.operators.sampling import consecutive_batches, filter_classes
from semblance.session import get_parallelism

PER_CLASS = 20

# Scale factors for positive and negative pairs, the similarity threshold, and the mining margin.
_ALPHA = 2.0
_BETA = 50.0
_PIVOT = 0.5
_MARGIN = 0.1


class BatchLoss(NamedTuple):
    positives: int
    negatives: int
    loss: float
    gradient: np.ndarray


def batch_loss(vectors: np.ndarray, labels: np.ndarray) -> BatchLoss:
    """Compute the mean loss of a batch of unit vectors, and its gradient with the mined pairs held fixed.

    The loss moves each anchor towards its hard positives and away from its hard negatives. An
    anchor with no positive or no negative has a loss of 0.
    """
    similarity = (vectors @ vectors.T).astype(np.float64)
    different_class = labels[:, None] != labels
    same_class = ~different_class & ~np.eye(len(labels), dtype=bool)
    positives = same_class & (
        similarity
        < np.where(different_class, similarity, -np.inf).max(axis=1, keepdims=True)
        + _MARGIN
    )
    negatives = different_class & (
        similarity
        > np.where(same_class, similarity, np.inf).min(axis=1, keepdims=True) - _MARGIN
    )
    pos_exp = positives * np.exp(-_ALPHA * (similarity - _PIVOT))
    neg_exp = negatives * np.exp(_BETA * (similarity - _PIVOT))
    pos_sum = pos_exp.sum(axis=1, keepdims=True)
    neg_sum = neg_exp.sum(axis=1, keepdims=True)
    loss = np.mean(np.log1p(pos_sum) / _ALPHA + np.log1p(neg_sum) / _BETA)
    similarity_gradient = (neg_exp / (1 + neg_sum) - pos_exp / (1 + pos_sum)) / len(
        labels
    )
    gradient = ((similarity_gradient + similarity_gradient.T) @ vectors).astype(
        vectors.dtype
    )
    return BatchLoss(int(positives.sum()), int(negatives.sum()), float(loss), gradient)


def assign_batches(
    rows: DataFrame, classes: Sequence[int], per_class: int = PER_CLASS
) -> DataFrame:
    """Filter to the given classes, assign a ``batch`` by ascending id, and partition with ``group_batches``."""
    rows = filter_classes(rows, classes)
    assignments_df = consecutive_batches(
        rows.select("image_id", "label"), per_class
    ).drop("label")
    return group_batches(rows.join(hint_sort_merge(assignments_df), "image_id"))


def group_batches(rows: DataFrame) -> DataFrame:
    """Distribute whole batches round-robin across sorted partitions, as the loss functions below require."""
    num_partitions = get_parallelism(rows.sparkSession)
    partitioned_df = rows.repartitionById(
        num_partitions, F.pmod("batch", F.lit(num_partitions)).cast("int")
    )
    return partitioned_df.sortWithinPartitions("batch", "image_id")


def multi_similarity_loss(batched_df: DataFrame) -> DataFrame:
    """Compute each batch's ``loss`` and counts of ``images`` and mined pairs. Embeddings must be non-zero."""

    def score_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scores = []
        for batch in runs(partition, "batch"):
            vectors = to_matrix(batch["embedding"], np.float64)
            result = batch_loss(
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
                batch["label"].to_numpy(),
            )
            scores.append(
                (
                    batch["batch"][0].as_py(),
                    len(batch),
                    result.positives,
                    result.negatives,
                    result.loss,
                )
            )
        yield from _to_record_batches(
            scores, ["batch", "images", "positives", "negatives", "loss"]
        )

    schema = (
        "batch bigint, images bigint, positives bigint, negatives bigint, loss double"
    )
    scores_df = batched_df.select(
        F.col("batch").cast("bigint"), "label", "embedding"
    ).mapInArrow(score_partition, schema)
    return scores_df.withColumn("images", F.col("images").cast("int"))


def model_losses(batched_df: DataFrame, models: Mapping[int, Weights]) -> DataFrame:
    """Score each model ``version`` on pixel batches, returning ``images`` and ``batches`` counts and mean ``loss``."""
    spark = batched_df.sparkSession
    broadcast_models = spark.sparkContext.broadcast(dict(models))

    def score_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scores = []
        for batch in runs(partition, "batch"):
            pixels = to_matrix(batch["pixels"], np.int16)
            labels = batch["label"].to_numpy()
            for version, weights in broadcast_models.value.items():
                vectors = network.embed(weights, pixels).astype(np.float64)
                scores.append((version, len(batch), batch_loss(vectors, labels).loss))
        yield from _to_record_batches(scores, ["version", "images", "loss"])

    scores_df = batched_df.select("batch", "label", "pixels").mapInArrow(
        score_partition, "version bigint, images bigint, loss double"
    )
    placeholder_df = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(models))), F.lit(0), F.lit(None)
    )
    return (
        scores_df.union(placeholder_df)
        .groupBy(F.col("version").cast("int").alias("version"))
        .agg(
            F.sum("images").alias("images"),
            F.count("loss").alias("batches"),
            F.avg("loss").alias("loss"),
        )
    )


def loss_gradients(batched_df: DataFrame, weights: Weights) -> DataFrame:
    """Compute the gradient of the mean batch ``loss`` per ``layer``, in double precision and without dropout.

    Gradients are summed within each partition, then combined by tree aggregation.
    """
    spark = batched_df.sparkSession
    broadcast_weights = spark.sparkContext.broadcast(to_float64(weights))

    def compute_gradients(partition: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in runs(partition, "batch"):
            features, conv_backward = network.convolutions(
                broadcast_weights.value, to_matrix(batch["pixels"], np.int16)
            )
            vectors, dense_backward = network.dense(broadcast_weights.value, features)
            result = batch_loss(vectors, batch["label"].to_numpy())
            gradients, feature_gradient = dense_backward(result.gradient)
            yield np.append(
                [1.0, result.loss], flatten(gradients | conv_backward(feature_gradient))
            )

    zero_value = np.zeros(2 + flatten(weights).size)
    total = fold_partitions(
        batched_df.select("batch", "label", "pixels"),
        get_parallelism(spark),
        compute_gradients,
        zero_value,
    )
    mean = total / max(total[0], 1)
    gradients = [gradient.ravel() for gradient in unflatten(mean[2:]).values()]
    table = pa.table(
        {
            "layer": list(SHAPES),
            "loss": [mean[1]] * len(SHAPES),
            "gradient_norm": [np.linalg.norm(gradient) for gradient in gradients],
            "gradient": gradients,
        }
    )
    return spark.createDataFrame(table).filter(F.lit(bool(total[0])))


def _to_record_batches(
    rows: list[tuple], column_names: list[str]
) -> list[pa.RecordBatch]:
    return (
        [pa.record_batch([pa.array(column) for column in zip(*rows)], column_names)]
        if rows
        else []
    )
