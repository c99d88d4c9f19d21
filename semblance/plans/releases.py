"""Jobs that publish a model's embeddings for serving and smoke test them."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance import releases, workflow
from semblance.functions.display import build_image_path
from semblance.functions.requests import build_request_body
from semblance.model.registry import latest_version
from semblance.model.weights import latest_weights
from semblance.neighbors.join import rank_neighbors
from semblance.operators.joins import hint_sort_merge
from semblance.operators.pictures import format_results
from semblance.operators.recommend import (
    recommend,
    recommend_for_bodies,
    recommended_ids,
)
from semblance.operators.search import enrich_neighbors
from semblance.scratch import materialize
from semblance.sources.dataset import Dataset
from semblance.sources.png import decode_png
from semblance.store.workspace import Workspace


def publish_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the served vectors with the latest model's embeddings, and return the synced index."""
    data = Dataset(spark, data_dir)
    workspace = serving_workspace(data)
    workflow.publish(
        workspace,
        data.images("train", spread=True),
        *latest_weights(data.table("model_weights"))
    )
    return workspace.index().snapshot().vectors.select("image_id", "embedding")


def train_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, publish and register the next version of the served model, and return the synced index."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark, "release")
    workflow.set_up_store(workspace)
    workspace.table(releases.REGISTRY).replace(data.table("model_versions"))
    version = workflow.train_and_publish(
        workspace, data.images("train", spread=True), data.images("test")
    )
    return _labelled_index(workspace, data.labels("train")).withColumn(
        "model_version", F.lit(version)
    )


def release_and_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the latest weights as a new model version, load it by name, and run it on every train image and id."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark, "model-release")
    images, (_, weights) = data.images("train", spread=True), latest_weights(
        data.table("model_weights")
    )
    workflow.set_up_store(workspace)
    workspace.table(releases.REGISTRY).replace(data.table("model_versions"))
    version = releases.get_next_version(workspace)
    workflow.publish(workspace, images, version, weights)
    releases.register_model(workspace, weights, version)

    model = releases.load_latest_model(Workspace(spark, workspace.folder))
    loaded_version = F.lit(model.getOrDefault("version")).alias("model_version")
    embeddings = model.transform(images).select("image_id", loaded_version, "embedding")
    return embeddings.join(
        hint_sort_merge(model.answer(data.labels("train"))), "image_id"
    )


def smoke_test_inference(
    spark: SparkSession, data_dir: str, image_id: int = workflow.SAMPLE_IMAGE_ID
) -> DataFrame:
    """Request one image's recommendations as a table row and as JSON, and load the query and result images."""
    data = Dataset(spark, data_dir)
    vectors = data.vectors()
    request = spark.range(image_id, image_id + 1, 1, 1).toDF("image_id")
    body = request.select(build_request_body(F.array("image_id")).alias("body"))
    query_image = vectors.filter(F.col("image_id") == image_id).select(
        F.lit(0).alias("rank"), "image_id"
    )
    version = (
        F.lit(latest_version(data.table("model_versions")))
        .cast("int")
        .alias("model_version")
    )

    def build_rows(route: str, recommendations: DataFrame) -> DataFrame:
        images = query_image.union(
            recommendations.select("rank", "recommended_image_id")
        )
        return images.select(F.lit(route).alias("route"), "*", version)

    table_df = build_rows("table", recommend(vectors, request))
    json_df = build_rows("json", recommend_for_bodies(vectors, body))
    results = materialize(table_df.union(json_df))
    paths = [
        path
        for (path,) in results.select(
            build_image_path(F.lit("train"), "image_id")
        ).collect()
    ]
    files = data.table("png_files").filter(F.col("path").isin(paths))
    return (
        format_results(results, "image_id", files)
        .withColumn("pixels", decode_png("png"))
        .drop("png")
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the raw files, and return each train image's label, new embedding and recommendations."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark, "all-stages")
    workflow.run_all(
        workspace,
        data.table("idx_manifest"),
        data.unpack("idx_files", workspace.path("landing")),
    )
    indexed_vectors = _labelled_index(
        workspace, workflow.read_prepared_images(workspace, "train").drop("pixels")
    )
    return indexed_vectors.join(
        recommended_ids(workspace.recommendation_table().read()), "image_id"
    )


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by injecting a failure between the vector write and the index sync, then rerunning the pipeline."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark, "recovery")
    manifest = data.table("idx_manifest")
    landing_dir = data.unpack("idx_files", workspace.path("landing"))

    def run_pipeline(**options) -> None:
        reopened, (version, weights) = Workspace(
            spark, workspace.folder
        ), latest_weights(data.table("model_weights"))
        publish = partial(
            workflow.publish, reopened, version=version, weights=weights, **options
        )
        workflow.run_all(reopened, manifest, landing_dir, publish)

    with suppress(_SimulatedFailure):
        run_pipeline(before_sync=_simulate_failure)
    run_pipeline()
    return rank_neighbors(
        workspace.recommendation_table().read(), "recommended_image_id"
    )


def serving_workspace(data: Dataset) -> Workspace:
    """Create a workspace with the dataset's valid vectors loaded into its vector table and index."""
    workspace = Workspace.scratch(data.spark, "serving")
    workflow.set_up_store(workspace)
    workspace.vector_table().replace(data.vectors())
    workspace.index().sync()
    return workspace


class _SimulatedFailure(Exception):
    """Raised to abort the first run of a recovery test."""


def _simulate_failure() -> None:
    raise _SimulatedFailure


def _labelled_index(workspace: Workspace, labels: DataFrame) -> DataFrame:
    vectors = workspace.index().snapshot().vectors.select("image_id", "embedding")
    return enrich_neighbors(vectors, labels, "image_id").select(
        "image_id", "label", "embedding"
    )
