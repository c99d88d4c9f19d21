"""Streaming ingestion of images and vectors. All streams upsert by key, so replaying a batch is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from semblance.functions.vectors import is_valid_vector
from semblance.layout import IMAGE_KEY
from semblance.model.embedding import embed
from semblance.model.network import Weights
from semblance.operators.deliveries import (
    load_deliveries,
    get_referenced_paths,
    validate_deliveries,
)
from semblance.operators.pictures import read_png
from semblance.scratch import materialize
from semblance.session import get_parallelism
from semblance.sources.files import find_files
from semblance.sources.partitioned import KeyedTable
from semblance.store.workspace import Workspace
from semblance.streaming.runner import is_new_batch, start

_IMAGES_SCHEMA = (
    "split string, image_id bigint, entry_id bigint, label int, pixels array<smallint>"
)


def get_or_create_image_table(workspace: Workspace) -> KeyedTable:
    """Return the target table for deliveries, creating an empty one if it does not exist."""
    images = workspace.keyed_table("images", IMAGE_KEY)
    images.create(StructType.fromDDL(_IMAGES_SCHEMA))
    return images


def ingest_deliveries(
    manifest: DataFrame, landing: str, workspace: Workspace
) -> StreamingQuery:
    """Start a streaming query that runs ``load_batch`` on each micro-batch of manifest entries."""

    def process_batch(entries: DataFrame, number: int) -> None:
        load_batch(entries, number, landing, workspace)

    return start(manifest, workspace.path("progress/ingest_deliveries"), process_batch)


def load_batch(
    entries: DataFrame, number: int, landing: str, workspace: Workspace
) -> DataFrame:
    """Upsert the images for a batch of manifest entries, keeping the highest ``entry_id`` per image.

    Only the referenced files are read from the ``landing`` folder. Entries that fail to load are written to
    ``rejected_deliveries``. Returns the loaded images, including any superseded by an existing row.
    """
    files = materialize(find_files(get_referenced_paths(entries).distinct(), landing))
    validated = materialize(validate_deliveries(entries, files))
    rejected = workspace.table("rejected_deliveries")
    if is_new_batch(rejected, number):
        rejected.append(validated.filter("status != 'ok'"), batch=number)
    loaded_images = materialize(load_deliveries(validated, files))
    get_or_create_image_table(workspace).merge(loaded_images, newest_by=["entry_id"])
    return loaded_images


def embed_pictures(
    files: DataFrame, weights: Weights, workspace: Workspace
) -> StreamingQuery:
    """Embed incoming training images into the vector table. Misnamed and unreadable files go to ``rejected_files``."""
    vectors = workspace.create_vector_table()
    rejected = workspace.table("rejected_files")

    def process_batch(images: DataFrame, number: int) -> None:
        if is_new_batch(rejected, number):
            rejected.append(
                images.filter("status != 'ok'").select("path", "status"), batch=number
            )
        vectors.put(
            embed(
                images.filter("status = 'ok' AND split = 'train'").select(
                    "image_id", "pixels"
                ),
                weights,
            )
        )

    # Repartition for parallelism: a batch of small files has few partitions, and model inference dominates the cost.
    repartitioned = files.repartition(get_parallelism(workspace.spark), "path")
    return start(
        read_png(repartitioned),
        workspace.path("progress/embed_pictures"),
        process_batch,
    )


def sync_index(
    change_feed: DataFrame, workspace: Workspace, available_now: bool = True
) -> StreamingQuery:
    """Apply a streaming change feed to the index and split any cells that become oversized.

    Inserts and updates with invalid vectors are written to ``quarantined_changes``.
    """
    index = workspace.index()
    quarantine = workspace.table("quarantined_changes")
    is_upsert = F.col("change_type").isin("insert", "update_postimage")
    is_invalid = ~is_valid_vector("embedding", index.storage.properties()["dimension"])

    def process_batch(changes: DataFrame, number: int) -> None:
        if is_new_batch(quarantine, number):
            quarantine.append(changes.filter(is_upsert & is_invalid), batch=number)
        index.apply_changes(changes)
        index.keep_cells_small()

    return start(
        change_feed, workspace.path("progress/sync_index"), process_batch, available_now
    )
