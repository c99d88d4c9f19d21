"""Tests for training jobs, evaluated by the quality of their embeddings."""

import numpy as np
import pytest

from semblance.model.embedding import embed
from semblance.model.training import TrainingConfig, fit_embedder
from semblance.model.weights import unflatten
from semblance.plans import releases, training
from semblance.sources.dataset import Dataset
from tests import brute_force
from tests.helpers import collect_by_key, capture_io_metrics


def collect_validated_vectors(result: dict, labels: dict) -> dict:
    """Return vectors by image ID from (label, embedding, ...) rows, checking labels, dimension and unit norm."""
    assert {image_id: row[0] for image_id, row in result.items()} == labels
    vectors = {image_id: np.array(row[1]) for image_id, row in result.items()}
    assert all(
        len(vector) == 256 and abs(np.linalg.norm(vector) - 1) < 1e-5
        for vector in vectors.values()
    )
    return vectors


def assert_classes_separated(
    vectors: dict, labels: dict, classes=brute_force.TRAINED_CLASSES
) -> None:
    accuracy, gap = brute_force.separation(vectors, labels, classes)
    assert accuracy >= 0.9 and gap >= 0.4


def test_trained_network_separates_unseen_images(spark, catalogue):
    labels = catalogue.labels("test")
    assert_classes_separated(
        collect_validated_vectors(
            collect_by_key(training.fit_embedder(spark, catalogue.folder)), labels
        ),
        labels,
    )


def test_history_validation_loss_matches_weights_of_each_epoch(spark, catalogue):
    history = collect_by_key(training.training_history(spark, catalogue.folder))
    labels = catalogue.labels("test")
    images_df = Dataset(spark, catalogue.folder).images("test")
    assert sorted(history) == [*range(1, len(history) + 1)]
    for _, (train_loss, validation_loss, weights) in sorted(history.items()):
        vectors = collect_validated_vectors(
            collect_by_key(embed(images_df, unflatten(np.float32(weights)))), labels
        )
        assert len(weights) == 232_320 and 0 < train_loss < 3.6
        assert validation_loss == pytest.approx(
            brute_force.mean_loss(vectors, labels), rel=1e-6
        )
    assert_classes_separated(vectors, labels)


def test_training_only_dense_layer_separates_classes(spark, catalogue):
    labels = catalogue.labels("train")
    vectors = collect_validated_vectors(
        collect_by_key(training.fit_dense_layer(spark, catalogue.folder)), labels
    )
    assert brute_force.separation(vectors, labels)[0] >= 0.9


def test_resumed_training_matches_uninterrupted_weights(spark, catalogue):
    tensors = collect_by_key(training.resume_training(spark, catalogue.folder), 2)
    assert len(tensors) == 16
    for layer, initial_weights in catalogue.latest_model.items():
        shape, weights = tensors["straight", layer]
        assert tensors["resumed", layer] == (shape, weights)
        assert (
            tuple(shape) == initial_weights.shape
            and np.isfinite(weights).all()
            and weights != initial_weights.ravel().tolist()
        )


def test_driver_result_size_does_not_scale_with_epoch_length(
    spark, workspace, tmp_path
):
    pixels_expr = (
        "transform(sequence(1, 784), n -> smallint(n * (id + 1) % 256)) AS pixels"
    )
    images_df = spark.range(12).selectExpr(
        "id AS image_id", "int(id % 2) AS label", pixels_expr
    )
    result_bytes = []
    for num_batches in (2, 8):
        config = TrainingConfig(
            (0, 1),
            per_class=2,
            epochs=1,
            batches_per_epoch=num_batches,
            workers=2,
            local_steps=1,
            goal=None,
        )
        with capture_io_metrics(spark, tmp_path) as io_metrics:
            fit_embedder(images_df, workspace.table(f"run_{num_batches}"), config)
        result_bytes.append(io_metrics["result_bytes"])
    assert result_bytes[1] < 1.5 * result_bytes[0]


def test_config_with_lower_test_loss_is_selected(spark, catalogue):
    result = collect_by_key(
        training.compare_training_recipes(spark, catalogue.folder), 2
    )
    labels = catalogue.labels("test")
    evaluations = []
    for config_name, classes in (
        ("large", brute_force.TRAINED_CLASSES),
        ("small", brute_force.TRAINED_CLASSES[:6]),
    ):
        config_rows = {
            image_id: row
            for (name, image_id), row in result.items()
            if name == config_name
        }
        vectors, ((loss, is_selected),) = collect_validated_vectors(
            config_rows, labels
        ), {row[2:] for row in config_rows.values()}
        assert_classes_separated(vectors, labels, classes)
        assert loss == pytest.approx(brute_force.mean_loss(vectors, labels), rel=1e-9)
        evaluations.append((loss, is_selected))
    assert [is_selected for _, is_selected in sorted(evaluations)] == [True, False]


def test_release_is_published_with_next_model_version(spark, catalogue):
    result = collect_by_key(releases.train_and_publish(spark, catalogue.folder))
    labels = catalogue.labels("train")
    assert_classes_separated(collect_validated_vectors(result, labels), labels)
    model_versions = [
        row
        for row in catalogue.table("model_versions")
        if row["model_name"] == "shop.vision.lookalike"
    ]
    assert {row[2] for row in result.values()} == {
        max(int(row["version"]) for row in model_versions) + 1
    }


def test_pipeline_produces_recommendations_from_files_end_to_end(spark, catalogue):
    labels = {
        key[1]: row[1]
        for key, row in catalogue.deliveries[1].items()
        if key[0] == "train"
    }
    result = collect_by_key(releases.run_all_stages(spark, catalogue.folder))
    vectors = collect_validated_vectors(result, labels)
    assert_classes_separated(vectors, labels)
    expected = brute_force.to_id_lists(
        brute_force.nearest(vectors, vectors, 5, others_only=True, zero_below=1e-5)
    )
    assert {image_id: row[2] for image_id, row in result.items()} == expected
