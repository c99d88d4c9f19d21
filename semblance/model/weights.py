"""Network weights as a table: one row of ``version``, ``layer``, ``shape`` and row-major ``weights`` per tensor."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.model.network import SHAPES, Weights


def stored_versions(weights_df: DataFrame) -> list[int]:
    """Return the distinct versions in a weights table, in ascending order."""
    return sorted(
        row[0]
        for row in weights_df.select(F.col("version").cast("int")).distinct().collect()
    )


def load_recent_weights(weights_df: DataFrame, num_versions: int) -> dict[int, Weights]:
    """Load the ``num_versions`` highest versions in descending numeric order. Each is under a megabyte."""
    sorted_df = weights_df.withColumn("version", F.col("version").cast("int")).orderBy(
        F.desc("version")
    )
    tensors = sorted_df.limit(num_versions * len(SHAPES)).toArrow()
    versions = tensors["version"].to_numpy()
    return {
        int(version): from_tensor_rows(tensors.filter(versions == version))
        for version in np.unique(versions)[::-1]
    }


def latest_weights(weights_df: DataFrame) -> tuple[int, Weights]:
    """Return the highest version and its weights."""
    latest = load_recent_weights(weights_df, 1)
    if not latest:
        raise LookupError("the weights table is empty")
    return latest.popitem()


def weights_table(spark: SparkSession, weights: Weights, version: int) -> DataFrame:
    return to_tensor_rows(spark, {"weights": weights}).select(
        F.lit(str(version)).alias("version"), "*"
    )


def to_tensor_rows(spark: SparkSession, columns: Mapping[str, Weights]) -> DataFrame:
    """Build one row per tensor with its ``layer``, ``shape`` and flattened values for each entry in ``columns``."""
    data = {
        "layer": list(SHAPES),
        "shape": pa.array(SHAPES.values(), pa.list_(pa.int32())),
    }
    for name, tensors in columns.items():
        data[name] = pa.array(
            [tensors[layer].ravel() for layer in SHAPES], pa.list_(pa.float32())
        )
    return spark.createDataFrame(pa.table(data)).coalesce(1)


def from_tensor_rows(rows: pa.Table, column: str = "weights") -> Weights:
    flat_tensors = {
        layer.as_py(): values.values.to_numpy()
        for layer, values in zip(rows["layer"], rows[column])
    }
    if flat_tensors.keys() != SHAPES.keys():
        raise ValueError(
            f"expected the tensors {sorted(SHAPES)}, found {sorted(flat_tensors)}"
        )
    return {
        layer: flat_tensors[layer].reshape(shape) for layer, shape in SHAPES.items()
    }


def to_float64(weights: Weights) -> Weights:
    return {layer: tensor.astype(np.float64) for layer, tensor in weights.items()}


def flatten(weights: Weights) -> np.ndarray:
    """Concatenate all tensors into one vector, filling missing tensors with zeros."""
    zeros = {
        layer: np.zeros(shape, np.float32)
        for layer, shape in SHAPES.items()
        if layer not in weights
    }
    return np.concatenate([(weights | zeros)[layer].ravel() for layer in SHAPES])


def unflatten(values: np.ndarray) -> Weights:
    """Split a vector from ``flatten`` back into tensors. The tensors are views of ``values``."""
    chunks = np.split(
        values, np.cumsum([math.prod(shape) for shape in SHAPES.values()])[:-1]
    )
    return {
        layer: chunk.reshape(shape)
        for (layer, shape), chunk in zip(SHAPES.items(), chunks)
    }
