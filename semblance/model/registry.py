"""The model registry: rows of ``model_name``, ``version``, ``run_id`` and ``created_at``.

Versions are stored as strings but compared as integers, so "10" is later than "9".
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SERVED_MODEL = "shop.vision.lookalike"


def latest_versions(registry_df: DataFrame) -> DataFrame:
    """Return the ``model_name``, ``version`` and ``run_id`` of each model's highest version."""
    latest = F.max_by(F.struct("version", "run_id"), F.col("version").cast("int"))
    return (
        registry_df.groupBy("model_name")
        .agg(latest.alias("latest"))
        .select("model_name", "latest.*")
    )


def latest_version(
    registry_df: DataFrame, model_name: str = SERVED_MODEL
) -> int | None:
    """Return the model's highest version, or None if it has no registered versions."""
    return (
        registry_df.filter(F.col("model_name") == model_name)
        .agg(F.max(F.col("version").cast("int")))
        .first()[0]
    )


def registry_entry(
    spark: SparkSession, version: int, run_id: str, model_name: str = SERVED_MODEL
) -> DataFrame:
    """Build the registry row for a model version, with the current UTC time as ``created_at``."""
    return spark.range(0, 1, 1, 1).select(
        F.lit(model_name).alias("model_name"),
        F.lit(str(version)).alias("version"),
        F.lit(run_id).alias("run_id"),
        F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()).alias("created_at"),
    )
