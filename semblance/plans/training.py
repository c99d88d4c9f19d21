"""Jobs that train the network."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance import workflow
from semblance.layout import CLASSES, TRAINING_CLASSES
from semblance.model import training
from semblance.model.embedding import embed
from semblance.model.loss import PER_CLASS, assign_batches, model_losses
from semblance.model.separation import Separation
from semblance.model.training import TrainingConfig
from semblance.model.weights import latest_weights, to_tensor_rows, weights_table
from semblance.operators.sampling import filter_classes
from semblance.scratch import materialize
from semblance.sources.dataset import Dataset
from semblance.store.workspace import Workspace

# Steps that update only the last layer are cheap enough to run a full epoch of local steps per cycle.
DENSE_RECIPE = TrainingConfig(
    dense_only=True,
    learning_rate=0.005,
    local_steps=138,
    goal=Separation(accuracy=0.9, gap=0.0),
)
CANDIDATE_RECIPES = {
    "large": TrainingConfig(),
    "small": TrainingConfig(
        classes=CLASSES[:6],
        per_class=6,
        learning_rate=0.001,
        epochs=10,
        batches_per_epoch=1000,
    ),
}


def fit_embedder(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train the full network and embed the held-out test images with the saved weights."""
    dataset = Dataset(spark, data_dir)
    train_df = dataset.images("train", spread=True)
    test_df = materialize(dataset.images("test", spread=True))
    workspace = Workspace.scratch(spark, "fit")
    return embed(
        test_df,
        workflow.train(
            workspace, train_df, 1, recipe, validation=test_df, goal_on_validation=True
        ),
    )


def training_history(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train the full network and write each epoch's training loss, test loss and weights to a table."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark, "history")
    test_df = materialize(dataset.images("test", spread=True))
    history_table = workspace.table("training_history")
    workflow.train(
        workspace,
        dataset.images("train", spread=True),
        1,
        recipe,
        validation=test_df,
        goal_on_validation=True,
    )
    history_table.replace(
        training.training_history(workflow.get_training_checkpoint_table(workspace, 1))
    )
    return history_table.read()


def fit_dense_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune only the latest model's last layer, save the result as the next version and embed the train images."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark, "fit-dense")
    train_df, (version, initial_weights) = dataset.images(
        "train", spread=True
    ), latest_weights(dataset.table("model_weights"))
    return embed(
        train_df,
        workflow.train(workspace, train_df, version + 1, DENSE_RECIPE, initial_weights),
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after two epochs for an uninterrupted run and a run resumed from a checkpoint."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark, "resume-training")
    train_df = materialize(
        filter_classes(dataset.images("train", spread=True), TRAINING_CLASSES)
    )
    _, initial_weights = latest_weights(dataset.table("model_weights"))
    num_batches = math.ceil(train_df.count() / (PER_CLASS * len(TRAINING_CLASSES)))
    config = TrainingConfig(epochs=2, batches_per_epoch=num_batches, goal=None)

    def fit(run_name: str, **options) -> DataFrame:
        weights = training.fit_embedder(
            train_df, workspace.table(run_name), config, initial_weights, **options
        )
        return to_tensor_rows(spark, {"weights": weights}).select(
            F.lit(run_name).alias("run"), "*"
        )

    fit("resumed", stop_after=1)
    return fit("straight").union(fit("resumed"))


def compare_training_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model per candidate config, save the one with the lowest test loss and return all test embeddings."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark, "recipes")
    train_df = dataset.images("train", spread=True)
    test_df = materialize(dataset.images("test", spread=True))
    test_batches_df = materialize(assign_batches(test_df, CLASSES))
    models = [
        training.fit_embedder(
            train_df,
            workspace.table(name),
            config,
            validation=test_batches_df,
            held_out=test_df,
        )
        for name, config in CANDIDATE_RECIPES.items()
    ]
    losses = [
        row.loss
        for row in sorted(
            model_losses(test_batches_df, dict(enumerate(models))).collect()
        )
    ]
    best_index = min(range(len(models)), key=lambda index: losses[index] or 0.0)
    workspace.table(workflow.WEIGHTS_TABLE).replace(
        weights_table(spark, models[best_index], 1)
    )
    result_dfs = [
        embed(test_df, models[index]).select(
            F.lit(name).alias("recipe"),
            "*",
            F.lit(losses[index]).cast("double").alias("loss"),
            F.lit(index == best_index).alias("chosen"),
        )
        for index, name in enumerate(CANDIDATE_RECIPES)
    ]
    return reduce(DataFrame.union, result_dfs)
