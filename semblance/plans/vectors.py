"""Jobs that validate, write, diff and restore the vector table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.functions.vectors import is_valid_vector, l2_norm, l2_normalize
from semblance.operators import changes, validation
from semblance.sources.dataset import Dataset
from semblance.store.vector_table import VectorTable
from semblance.store.workspace import Workspace


def validate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the vector table's validation rules in the staged snapshot."""
    return validation.validate_vectors(
        Dataset(spark, data_dir).table("staged_embeddings")
    )


def write_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the vector table with the valid staged rows and quarantine the invalid ones."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark, "write-embeddings")
    table = _create_vector_table_copy(dataset, workspace)
    table.replace(_get_valid_staged_vectors(dataset, workspace))
    return table.read().select("image_id", "embedding")


def upsert_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid staged rows into the vector table and report the action taken for each id."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark, "upsert-embeddings")
    table = _create_vector_table_copy(dataset, workspace)
    actions_df = table.upsert(_get_valid_staged_vectors(dataset, workspace))
    return (
        table.read()
        .drop("last_version")
        .join(actions_df, "image_id", "left")
        .fillna({"action": "untouched"})
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to a copy of the vector table."""
    dataset = Dataset(spark, data_dir)
    table = _create_vector_table_copy(
        dataset, Workspace.scratch(spark, "merge-changes")
    )
    table.apply_changes(dataset.table("embedding_changes"))
    return table.read()


def restore_vectors_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 3, 10)
) -> DataFrame:
    """Write a snapshot of the vector table as of just before ``moment`` (UTC), flagging ids that changed since."""
    dataset = Dataset(spark, data_dir)
    restored_table = Workspace.scratch(spark, "restore").table("restored_embeddings")
    restored_table.replace(
        changes.restore_as_of(
            dataset.table("image_embeddings"),
            dataset.table("embedding_changes"),
            moment,
        )
    )
    return restored_table.read()


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change feed from the indexed vectors to the staged snapshot."""
    dataset = Dataset(spark, data_dir)
    return changes.diff_snapshots(
        dataset.vectors(),
        validation.get_valid_vectors(dataset.table("staged_embeddings")),
    )


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each image's indexed and staged embeddings."""
    dataset = Dataset(spark, data_dir)
    return changes.embedding_drift(
        dataset.vectors(),
        validation.get_valid_vectors(dataset.table("staged_embeddings")),
    )


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2 norm and unit vector of each stored embedding; both are null for invalid vectors."""
    embeddings_df = Dataset(spark, data_dir).table("image_embeddings")
    with_norm_df = embeddings_df.withColumn(
        "norm", F.when(is_valid_vector("embedding"), l2_norm("embedding"))
    )
    return with_norm_df.select(
        "image_id",
        "norm",
        l2_normalize("embedding", F.col("norm")).alias("unit_embedding"),
    )


def _create_vector_table_copy(data: Dataset, workspace: Workspace) -> VectorTable:
    """Copy the dataset's embeddings into a writable vector table."""
    table = workspace.create_vector_table()
    table.replace(data.table("image_embeddings"), allow_unsound=True)
    return table


def _get_valid_staged_vectors(data: Dataset, workspace: Workspace) -> DataFrame:
    staged_df = data.table("staged_embeddings")
    workspace.report(
        "quarantined_embeddings", validation.get_rejected_vectors(staged_df)
    )
    return validation.get_valid_vectors(staged_df)
