"""Four-stage pipeline from file ingestion to recommendations. Stages share state only through the workspace.

Each stage is idempotent and ``run_stages`` skips completed stages, so an interrupted run can be
resumed by restarting it.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance import releases
from semblance.functions.display import build_image_path
from semblance.functions.requests import build_request_body
from semblance.layout import EMBEDDING_DIM, SPLITS
from semblance.model.embedding import EMBEDDING_NOISE, embed
from semblance.model.estimator import Embedder, EmbedderModel
from semblance.model.network import Weights
from semblance.model.training import TrainingConfig
from semblance.model.weights import latest_weights, weights_table
from semblance.neighbors.metrics import Euclidean
from semblance.operators.audit import split_counts
from semblance.operators.deliveries import (
    load_deliveries,
    get_referenced_paths,
    validate_deliveries,
)
from semblance.operators.images import pack_pixels, unpack_pixels
from semblance.operators.pictures import export_png
from semblance.operators.recommend import recommend_for_bodies
from semblance.scratch import materialize, new_folder
from semblance.sources import filesystem
from semblance.sources.dataset import union_splits
from semblance.sources.files import find_files, list_files
from semblance.sources.tables import Table
from semblance.store.workspace import Workspace

logger = logging.getLogger(__name__)

WEIGHTS_TABLE = "model_weights"

# Image used to smoke-test a release.
SAMPLE_IMAGE_ID = 42


def run_stages(
    workspace: Workspace,
    stages: Mapping[str, Callable[[], object]],
    run: str = "default",
) -> list[str]:
    """Execute the pending stages of ``run`` in order and return their names. A failure aborts the run."""
    executed_stages = []
    for name, stage in stages.items():
        marker_path = workspace.path(f"runs/{run}/{name}.done")
        if not filesystem.exists(workspace.spark, marker_path):
            logger.info("starting stage %s", name)
            stage()
            filesystem.write_bytes(workspace.spark, marker_path, b"")
            executed_stages.append(name)
    return executed_stages


def run_all(
    workspace: Workspace,
    manifest: DataFrame,
    landing: str,
    publish_fn: Callable[[DataFrame], object] | None = None,
    run: str = "default",
) -> list[str]:
    """Ingest deliveries from the ``landing`` directory, set up the store, publish vectors and compute recommendations.

    ``publish_fn`` publishes the training images. The default trains a new model first.
    """

    def default_publish(images: DataFrame) -> None:
        train_and_publish(workspace, images, read_prepared_images(workspace, "test"))

    stages = {
        "prepare": lambda: prepare_images(workspace, manifest, landing),
        "set_up": lambda: set_up_store(workspace),
        "publish": lambda: (publish_fn or default_publish)(
            read_prepared_images(workspace, "train")
        ),
        "recommend": lambda: recommend_catalogue(workspace),
    }
    return run_stages(workspace, stages, run)


def prepare_images(workspace: Workspace, manifest: DataFrame, landing: str) -> None:
    """Convert the gzip files in ``landing`` to one pixel table per split and one PNG per image, then verify both."""
    spark = workspace.spark
    namespace = workspace.namespace
    filesystem.make_folder(spark, workspace.pictures)
    files_df = materialize(
        find_files(get_referenced_paths(manifest).distinct(), landing)
    )
    validated_df = materialize(validate_deliveries(manifest, files_df))
    workspace.report("rejected_deliveries", validated_df.filter("status != 'ok'"))
    images = materialize(load_deliveries(validated_df, files_df).drop("entry_id"))
    for split in SPLITS:
        namespace.overwrite_table(
            f"{split}_pixels",
            unpack_pixels(images.filter(F.col("split") == split).drop("split")),
        )
    export_png(images, workspace.pictures)
    verify_images(workspace, dict(images.groupBy("split").count().collect()))


def verify_images(workspace: Workspace, expected_counts: Mapping[str, int]) -> None:
    """Raise unless each split's row count and image file count match ``expected_counts``.

    Orphaned files are reported in the ``surplus_pictures`` table for manual cleanup.
    """
    stored_df = union_splits(
        lambda split: workspace.namespace.scan_table(f"{split}_pixels").select(
            "image_id"
        )
    )
    files_df = materialize(
        list_files(workspace.spark, workspace.pictures).select("path")
    )
    orphaned_df = files_df.join(
        stored_df.select(build_image_path("split", "image_id").alias("path")),
        "path",
        "left_anti",
    )
    if orphan_count := workspace.report("surplus_pictures", orphaned_df):
        raise RuntimeError(
            f"{orphan_count} files in {workspace.pictures} belong to no image"
        )
    for split, row_count, file_count in split_counts(stored_df, files_df).collect():
        logger.info("prepared %s: %d rows, %d files", split, row_count, file_count)
        if row_count != expected_counts.get(split, 0):
            raise RuntimeError(
                f"{expected_counts.get(split, 0)} {split} images were loaded, but {row_count} rows are stored"
            )
        if file_count != row_count:
            raise RuntimeError(
                f"pictures are missing from {workspace.pictures}: {file_count} for {row_count} {split} rows"
            )


def read_prepared_images(workspace: Workspace, split: str) -> DataFrame:
    """Read ``image_id``, ``label`` and ``pixels`` for a split written by ``prepare_images``."""
    return pack_pixels(workspace.namespace.scan_table(f"{split}_pixels"))


def set_up_store(workspace: Workspace, dimension: int = EMBEDDING_DIM) -> None:
    """Create the namespace, the vector table and the index that syncs from it, if they do not exist."""
    logger.info("using namespace %s", workspace.namespace.name)
    workspace.index().follow(workspace.create_vector_table(dimension))


def publish(
    workspace: Workspace,
    images: DataFrame,
    version: int,
    weights: Weights,
    before_sync: Callable[[], None] | None = None,
) -> None:
    """Overwrite the vector table with the image embeddings, then sync the index.

    The ``before_sync`` hook runs between the two steps. If it raises, the index keeps serving the old vectors.
    """
    workspace.vector_table().replace(
        embed(images.select("image_id", "pixels"), weights), version
    )
    if before_sync:
        before_sync()
    workspace.index().sync()


def get_training_checkpoint_table(workspace: Workspace, version: int) -> Table:
    """Return the table where ``train`` checkpoints a model version after each epoch."""
    return workspace.table(f"training_run_{version}")


def train(
    workspace: Workspace,
    images: DataFrame,
    version: int,
    recipe: TrainingConfig = TrainingConfig(),
    start: Weights | None = None,
    validation: DataFrame | None = None,
    goal_on_validation: bool = False,
) -> Weights:
    """Start or resume training a model version, append it to the weights table and return the stored weights.

    ``validation`` images are evaluated after each epoch. With ``goal_on_validation``, they must also meet the goal.
    """
    embedder = Embedder.following(
        recipe, runFolder=get_training_checkpoint_table(workspace, version).folder
    )
    if start is not None:
        embedder.setParams(initialModel=new_folder(workspace.spark, "initial-model"))
        EmbedderModel(start).save(embedder.getOrDefault("initialModel"))
    if validation is not None:
        embedder.setParams(
            validationIndicatorCol="is_validation", goalOnValidation=goal_on_validation
        )
        split_dfs = images.selectExpr(
            "*", "false AS is_validation"
        ), validation.selectExpr("*", "true AS is_validation")
        images = DataFrame.unionByName(*split_dfs)
    weights = embedder.fit(images).weights
    table = workspace.table(WEIGHTS_TABLE)
    if table.properties().get("model_version") != version:
        table.append(
            weights_table(workspace.spark, weights, version), model_version=version
        )
    return latest_weights(table.read().filter(F.col("version") == str(version)))[1]


def train_and_publish(
    workspace: Workspace,
    images: DataFrame,
    validation: DataFrame,
    recipe: TrainingConfig = TrainingConfig(),
) -> int:
    """Train the next version of the served model, publish its vectors, then register it and return its version."""
    version = releases.get_next_version(workspace)
    weights = train(workspace, images, version, recipe, validation=validation)
    publish(workspace, images, version, weights)
    releases.register_model(workspace, weights, version)
    return version


def recommend_catalogue(workspace: Workspace) -> None:
    """Precompute exact recommendations for every indexed image, then smoke-test the index with a sample request."""
    snapshot = workspace.index().snapshot()
    metric = Euclidean(EMBEDDING_NOISE)
    workspace.recommendation_table().compute(snapshot.vectors, metric)
    request_df = workspace.spark.range(0, 1, 1, 1).select(
        build_request_body(F.lit([SAMPLE_IMAGE_ID])).alias("body")
    )
    recommendations = recommend_for_bodies(
        snapshot.vectors, request_df, metric=metric
    ).collect()
    logger.info(
        "image %d looks like %s",
        SAMPLE_IMAGE_ID,
        [row.recommended_image_id for row in recommendations],
    )
