"""Batch inference over DataFrames of images."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.broadcasts import share
from semblance.functions.arrow import to_lists, to_matrix
from semblance.model import network
from semblance.model.network import Weights
from semblance.workers import frees_memory

# The network runs in single precision, so embedding distances below this tolerance are treated as 0.
EMBEDDING_NOISE = 1e-5


def embedding(
    spark: SparkSession, weights: Weights, pixels: Column | str = "pixels"
) -> Column:
    """Return a column of image embeddings. Each embedding is independent of the other rows."""
    return _make_forward_udf(spark, network.embed, weights)(pixels)


def embed(images: DataFrame, weights: Weights) -> DataFrame:
    """Replace the ``pixels`` column with ``embedding``."""
    return images.withColumn("embedding", embedding(images.sparkSession, weights)).drop(
        "pixels"
    )


def extract_features(images: DataFrame, weights: Weights) -> DataFrame:
    """Replace the ``pixels`` column with ``features``, the input to the dense layer."""
    features_udf = _make_forward_udf(images.sparkSession, network.features, weights)
    return images.withColumn("features", features_udf("pixels")).drop("pixels")


def _make_forward_udf(
    spark: SparkSession,
    forward_fn: Callable[[Weights, np.ndarray], np.ndarray],
    weights: Weights,
) -> Callable:
    broadcast_weights = share(spark, weights)

    @F.arrow_udf("array<float>")
    @frees_memory
    def forward(pixels: pa.Array) -> pa.Array:
        return to_lists(
            forward_fn(broadcast_weights.value, to_matrix(pixels, np.int16)).astype(
                np.float32, copy=False
            )
        )

    return forward
