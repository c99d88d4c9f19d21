"""Two embedding quality metrics, computed from per-class sums to avoid pairwise comparisons."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from semblance.functions.arrow import to_matrix
from semblance.layout import EMBEDDING_DIM
from semblance.operators.folding import fold_partitions
from semblance.operators.sampling import filter_classes
from semblance.session import get_parallelism


class Separation(NamedTuple):
    """Class separation metrics.

    ``accuracy`` is the fraction of images whose nearest class centroid by cosine similarity is their own.
    ``gap`` is the mean intra-class cosine similarity minus the mean inter-class cosine similarity.
    """

    accuracy: float
    gap: float

    def meets(self, goal: "Separation") -> bool:
        return self.accuracy >= goal.accuracy and self.gap >= goal.gap


def class_separation(
    embeddings_df: DataFrame, classes: Sequence[int], dimension: int = EMBEDDING_DIM
) -> Separation:
    """Compute separation metrics for the given classes in two passes over their unit-length embeddings."""
    filtered_df = filter_classes(embeddings_df, classes).select("label", "embedding")
    num_partitions = get_parallelism(filtered_df.sparkSession)
    class_labels = np.array(classes)

    def sum_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            membership = (class_labels[:, None] == batch["label"].to_numpy()).astype(
                np.float64
            )
            yield np.column_stack(
                [
                    membership @ to_matrix(batch["embedding"], np.float64),
                    membership.sum(axis=1),
                ]
            )

    totals = fold_partitions(
        filtered_df,
        num_partitions,
        sum_by_class,
        np.zeros((len(class_labels), dimension + 1)),
    )
    is_present = totals[:, -1] > 0
    sums = totals[is_present, :-1]
    sizes = totals[is_present, -1]
    unit_centroids = sums / np.maximum(
        np.linalg.norm(sums, axis=1, keepdims=True), np.finfo(float).tiny
    )

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            predicted = class_labels[is_present][
                (to_matrix(batch["embedding"], np.float64) @ unit_centroids.T).argmax(
                    axis=1
                )
            ]
            yield np.array([np.count_nonzero(predicted == batch["label"].to_numpy())])

    num_correct = fold_partitions(
        filtered_df, num_partitions, count_correct, np.zeros(1)
    )[0]
    num_images = sizes.sum()
    intra_sum = np.square(sums).sum()
    intra_pairs = sizes @ sizes - num_images
    inter_pairs = num_images**2 - sizes @ sizes
    intra_mean = (intra_sum - num_images) / intra_pairs if intra_pairs else 1.0
    inter_mean = (
        (np.square(sums.sum(axis=0)).sum() - intra_sum) / inter_pairs
        if inter_pairs
        else 0.0
    )
    return Separation(
        float(num_correct / max(num_images, 1)), float(intra_mean - inter_mean)
    )
