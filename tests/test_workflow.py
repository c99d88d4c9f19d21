"""Tests for failure handling and reruns in workflow stages, publishing and training."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext

from semblance import workflow
from semblance.model import training
from semblance.model.embedding import embed
from semblance.model.network import random_weights
from semblance.model.separation import Separation, class_separation
from semblance.model.training import (
    TrainingConfig,
    fit_embedder,
    training_history,
    training_progress,
)
from semblance.model.weights import flatten
from semblance.sources import filesystem
from semblance.sources.dataset import Dataset
from semblance.sources.files import read_files
from tests import brute_force
from tests.helpers import collect_by_key, make_vector_df

SHORT_RECIPE = TrainingConfig(per_class=3, epochs=1, batches_per_epoch=10, goal=None)


@pytest.fixture(scope="module")
def images(spark, awkward):
    return Dataset(spark, awkward.folder).images("train").checkpoint()


def failing_stage():
    raise RuntimeError("broken stage")


def test_failed_stage_blocks_downstream_and_rerun_skips_completed_stages(workspace):
    started_stages = []
    stages = {
        name: lambda name=name: started_stages.append(name) for name in ("a", "b", "c")
    }
    with pytest.raises(RuntimeError):
        workflow.run_stages(workspace, stages | {"b": failing_stage})
    assert started_stages == ["a"]
    assert workflow.run_stages(workspace, stages) == ["b", "c"]
    assert workflow.run_stages(workspace, stages, run="next") == ["a", "b", "c"]


def test_image_preparation_detects_missing_or_orphaned_data_and_is_idempotent(
    spark, awkward, workspace, monkeypatch
):
    dataset = Dataset(spark, awkward.folder)
    delivery_inputs = dataset.table("idx_manifest"), dataset.unpack(
        "idx_files", workspace.path("landing")
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="pictures are missing"
    ):
        patch.setattr(workflow, "export_png", lambda *_: None)
        workflow.prepare_images(workspace, *delivery_inputs)
    workflow.prepare_images(workspace, *delivery_inputs)

    validation_results, expected_images = awkward.deliveries
    files = {
        path: brute_force.decode_png_pixels(png)
        for path, png in collect_by_key(read_files(spark, workspace.pictures)).items()
    }
    assert files == {
        f"images/{split}/{image_id}.png": row[2]
        for (split, image_id), row in expected_images.items()
    }
    assert sum(
        workflow.read_prepared_images(workspace, split).count()
        for split in ("train", "test")
    ) == len(expected_images)
    assert workspace.table("rejected_deliveries").read().count() == sum(
        result[2] != "ok" for result in validation_results
    )

    split_counts = Counter(split for split, _ in expected_images)
    with pytest.raises(RuntimeError, match="rows are stored"):
        workflow.verify_images(workspace, split_counts + Counter(["train"]))
    filesystem.write_bytes(
        spark, f"{workspace.pictures}/images/test/123456789.png", b""
    )
    with pytest.raises(RuntimeError, match="belong to no image"):
        workflow.verify_images(workspace, split_counts)
    assert "images/test/123456789.png" in collect_by_key(
        workspace.table("surplus_pictures").read()
    )


def test_index_serves_previous_vectors_until_synced(spark, workspace, images):
    workflow.set_up_store(workspace)
    workspace.vector_table().replace(make_vector_df(spark, {-1: [1.0] * 256}))
    workspace.index().sync()
    with pytest.raises(RuntimeError):
        workflow.publish(
            workspace, images, 1, random_weights(0), before_sync=failing_stage
        )
    assert (
        workspace.vector_table().read().count(),
        workspace.index().snapshot().vectors.count(),
    ) == (80, 1)


def test_validation_reports_loss_without_affecting_weights(workspace, images):
    baseline_weights = workflow.train(workspace, images, 1, SHORT_RECIPE)
    validated_weights = workflow.train(
        workspace, images.repartition(3), 2, SHORT_RECIPE, validation=images
    )
    assert all(
        (baseline_weights[layer] == validated_weights[layer]).all()
        for layer in baseline_weights
    )
    (metrics,) = training_progress(workspace.table("training_run_2")).history
    assert (
        metrics["epoch"] == 1
        and metrics["training_loss"] > 0
        and metrics["validation_loss"] > 0
    )
    assert (
        len(
            collect_by_key(
                workspace.table(workflow.WEIGHTS_TABLE)
                .read()
                .select("version", "layer"),
                2,
            )
        )
        == 16
    )


def test_training_is_deterministic_under_task_retries(
    spark, workspace, images, monkeypatch
):
    expected_weights = fit_embedder(
        images, workspace.table("undisturbed"), SHORT_RECIPE
    )
    original_runs = training.runs

    def fail_after_first_batch(partition, key):
        for batch in original_runs(partition, key):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    monkeypatch.setattr(training, "runs", fail_after_first_batch)
    retried_weights = fit_embedder(images, workspace.table("retried"), SHORT_RECIPE)
    assert all(
        (expected_weights[layer] == retried_weights[layer]).all()
        for layer in expected_weights
    )


def test_frozen_layers_are_not_updated(workspace, images):
    initial_weights = random_weights(3)
    run_table = workspace.table("run")
    weights = fit_embedder(
        images, run_table, replace(SHORT_RECIPE, dense_only=True), initial_weights
    )
    assert [
        layer
        for layer in initial_weights
        if (weights[layer] != initial_weights[layer]).any()
    ] == ["dense_kernel", "dense_bias"]
    with pytest.raises(ValueError, match="another recipe"):
        fit_embedder(images, run_table, SHORT_RECIPE, initial_weights)


@pytest.mark.parametrize("workers", [1, 8, 500])
def test_cycles_cover_every_batch_once(workers):
    config = TrainingConfig(workers=workers)
    assert [
        batch for epoch in range(2) for cycle in config.cycles(epoch) for batch in cycle
    ] == list(range(2200))


def test_training_does_not_stop_early_when_only_training_set_meets_goal(
    spark, workspace
):
    # Synthetic data: two simple pixel patterns that are uncorrelated with the held-out labels.
    pixels_expr = "transform(sequence(0, 783), place -> smallint(if(place % (2 + id % 2 * 5) = 0, 255, 0))) AS pixels"
    train_df, held_out_df = (
        spark.range(0, 80, 1, 2).selectExpr(
            "id AS image_id", f"int(2 + {label_expr} % 2) AS label", pixels_expr
        )
        for label_expr in ("id", "id div 2")
    )
    config = replace(
        SHORT_RECIPE, epochs=2, workers=2, goal=Separation(accuracy=0.9, gap=-1)
    )
    fit_embedder(train_df, workspace.table("alone"), config)
    weights = fit_embedder(
        train_df, workspace.table("checked"), config, held_out=held_out_df
    )
    baseline_history, held_out_history = (
        collect_by_key(training_history(workspace.table(name)))
        for name in ("alone", "checked")
    )
    assert baseline_history.keys() == {1} and held_out_history.keys() == {1, 2}
    assert not training_progress(workspace.table("checked")).goal_met
    assert (
        held_out_history[1] == baseline_history[1]
        and held_out_history[1][2]
        != held_out_history[2][2]
        == flatten(weights).tolist()
    )


def test_separation_from_class_sums_matches_pairwise_computation(awkward, images):
    embeddings_df = embed(images, random_weights(0)).filter("image_id > 0").checkpoint()
    expected = brute_force.separation(
        collect_by_key(embeddings_df.drop("label")), awkward.labels("train")
    )
    assert np.allclose(
        class_separation(embeddings_df, brute_force.TRAINED_CLASSES),
        expected,
        atol=1e-6,
    )
