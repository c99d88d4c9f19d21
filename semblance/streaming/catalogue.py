"""End-to-end streaming pipeline that updates images, vectors, the index and recommendation lists from deliveries.

Every step upserts by key and receives all images whose latest manifest entry is in the batch, even if a previous
attempt already stored them. Batches are therefore idempotent and can be retried after a failure at any step.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from semblance import workflow
from semblance.layout import IMAGE_KEY
from semblance.model.embedding import EMBEDDING_NOISE, embed
from semblance.model.network import Weights
from semblance.neighbors.metrics import Euclidean
from semblance.operators.joins import hint_sort_merge
from semblance.scratch import materialize
from semblance.session import get_parallelism
from semblance.store.workspace import Workspace
from semblance.streaming.ingest import get_or_create_image_table, load_batch
from semblance.streaming.runner import start


def keep_current(
    manifest: DataFrame, landing: str, weights: Weights, workspace: Workspace
) -> StreamingQuery:
    """Load incoming manifest entries, embed new and updated training images, and update all downstream tables.

    Each batch is merged into the existing index cells and oversized cells are split. The index is rebuilt only when
    splitting is not enough. Only the lists that gain or lose a new or updated image are recomputed and rewritten.
    """
    workflow.set_up_store(workspace)
    images = get_or_create_image_table(workspace)
    vectors = workspace.vector_table()
    index = workspace.index()
    recommendations = workspace.recommendation_table()
    recommendations.create()

    def process_batch(entries: DataFrame, number: int) -> None:
        train_images = load_batch(entries, number, landing, workspace).filter(
            "split = 'train'"
        )
        current_entries = hint_sort_merge(
            images.matching(train_images).select(*IMAGE_KEY, "entry_id")
        )
        latest_images = train_images.join(
            current_entries, current_entries.columns, "left_semi"
        ).select("image_id", "pixels")
        # Repartition for parallelism: a batch has few partitions, and model inference dominates the cost.
        embeddings = materialize(
            embed(
                latest_images.repartition(get_parallelism(workspace.spark), "image_id"),
                weights,
            )
        )
        if embeddings.isEmpty():
            return
        vectors.put(embeddings)
        index.sync()
        index.keep_cells_small()
        recommendations.sync(index.snapshot(), Euclidean(EMBEDDING_NOISE))

    return start(manifest, workspace.path("progress/keep_current"), process_batch)
