"""Tests for the embedding network's Spark ML estimator, model persistence and releases."""

from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel

from semblance import releases, workflow
from semblance.model.embedding import embed
from semblance.model.estimator import Embedder
from semblance.model.network import random_weights
from semblance.model.training import TrainingConfig, fit_embedder
from semblance.plans.releases import release_and_load_model
from semblance.sources.dataset import Dataset
from semblance.store.workspace import Workspace
from tests import brute_force
from tests.helpers import assert_same_vectors, collect_by_key

SHORT_RECIPE = TrainingConfig(
    per_class=3, epochs=1, batches_per_epoch=6, workers=2, goal=None
)


@pytest.fixture(scope="module")
def images(spark, awkward):
    return Dataset(spark, awkward.folder).images("train").checkpoint()


def exact_neighbor_lists(vectors: dict, others_only: bool = True) -> dict:
    return brute_force.to_id_lists(
        brute_force.nearest(
            vectors, vectors, 5, others_only=others_only, zero_below=1e-5
        )
    )


@pytest.mark.parametrize(
    "recipe",
    [
        TrainingConfig(),
        replace(SHORT_RECIPE, classes=(1, 2), classes_per_batch=2, dense_only=True),
    ],
)
def test_saved_estimator_preserves_training_config(spark, tmp_path, recipe):
    Embedder.following(recipe).save(str(tmp_path / "estimator"))
    assert Embedder.load(str(tmp_path / "estimator")).recipe() == recipe


def test_reloaded_pipeline_embeddings_match_direct_training(
    workspace, images, tmp_path
):
    renamed = images.toDF("number", "kind", "picture")
    embedder = Embedder.following(
        SHORT_RECIPE,
        idCol="number",
        labelCol="kind",
        inputCol="picture",
        outputCol="vector",
    )
    Pipeline(stages=[embedder]).fit(renamed, {embedder.seed: 7}).save(
        str(tmp_path / "model")
    )
    actual = PipelineModel.load(str(tmp_path / "model")).transform(renamed)
    weights = fit_embedder(
        images, workspace.table("run"), replace(SHORT_RECIPE, seed=7)
    )
    assert collect_by_key(actual.drop("picture")) == collect_by_key(
        embed(images, weights)
    )


def test_each_release_serves_its_own_embeddings(spark, workspace, images):
    workflow.set_up_store(workspace)
    models = []
    for seed in (0, 1):
        version = releases.get_next_version(workspace)
        workflow.publish(workspace, images, version, random_weights(seed))
        releases.register_model(workspace, random_weights(seed), version)
        models.append(releases.load_latest_model(Workspace(spark, workspace.folder)))
    assert [model.getOrDefault("version") for model in models] == [1, 2]
    embedding_sets = [
        collect_by_key(model.transform(images).select("image_id", "embedding"))
        for model in models
    ]
    assert [collect_by_key(model.answer(images)) for model in models] == [
        exact_neighbor_lists(vectors) for vectors in embedding_sets
    ]
    assert collect_by_key(
        models[0].answer_pictures(images.drop("label"))
    ) == exact_neighbor_lists(embedding_sets[0], others_only=False)
    with pytest.raises(LookupError):
        releases.load_latest_model(workspace, "another.model")


def test_loaded_release_returns_embeddings_and_recommendations_for_all_train_images(
    spark, either
):
    result = collect_by_key(release_and_load_model(spark, either.folder))
    registered_versions = [
        row
        for row in either.table("model_versions")
        if row["model_name"] == "shop.vision.lookalike"
    ]
    vectors = {image_id: row[1] for image_id, row in result.items()}
    assert_same_vectors(vectors, either.embedded("train"))
    version = max(int(row["version"]) for row in registered_versions) + 1
    expected = {
        image_id: (version, ids)
        for image_id, ids in exact_neighbor_lists(vectors).items()
    }
    assert {image_id: row[::2] for image_id, row in result.items()} == expected
