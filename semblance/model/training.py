"""Data-parallel training of the embedding network.

One Spark job per batch would be dominated by scheduling overhead. Instead, each job runs one cycle:
the next batches are distributed across workers, every worker takes one Adam step (Kingma and Ba,
ICLR 2015) per batch from the same initial state, and their states are averaged (Stich, "Local SGD
Converges Fast and Communicates Little", ICLR 2019). The number of workers comes from the training
config, not the cluster, so a run produces the same weights however often it is interrupted. Between
cycles the state stays on shared storage, so the data collected to the driver does not grow with the
length of an epoch.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from semblance.functions.arrow import runs, to_matrix
from semblance.layout import TRAINING_CLASSES
from semblance.model import network
from semblance.model.embedding import embed, extract_features
from semblance.model.loss import PER_CLASS, batch_loss, model_losses
from semblance.model.network import Weights
from semblance.model.separation import Separation, class_separation
from semblance.model.weights import flatten, from_tensor_rows, to_tensor_rows, unflatten
from semblance.operators.folding import sum_on_executors
from semblance.operators.joins import broadcast_if_small
from semblance.operators.sampling import draw_positions, filter_classes, shuffle_classes
from semblance.scratch import materialize
from semblance.sources.tables import Table

logger = logging.getLogger(__name__)

# Adam's decay rates for the first and second moments, and the epsilon that prevents division by zero.
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7

_STATE_COLUMNS = ("weights", "first_moment", "second_moment")

# A smaller held-out set gives unreliable metrics, so the goal is evaluated on the training images instead.
MIN_HELD_OUT = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    A batch has ``per_class`` images from each of the ``classes``, or from ``classes_per_batch`` of them.
    ``dense_only`` freezes the convolutions and disables dropout. Each of the ``workers`` is one task,
    and takes ``local_steps`` steps per cycle. Training stops early once an epoch meets the ``goal``.
    """

    classes: tuple[int, ...] = TRAINING_CLASSES
    classes_per_batch: int | None = None
    per_class: int = PER_CLASS
    learning_rate: float = 0.0013508067254937172
    epochs: int = 20
    batches_per_epoch: int = 1100
    dropout: float = 0.3
    dense_only: bool = False
    workers: int = 8
    local_steps: int = 46
    goal: Separation | None = Separation(accuracy=0.9, gap=0.4)
    seed: int = 42

    def cycles(self, epoch: int) -> list[range]:
        """Split an epoch's batch indices into one range per cycle. Epochs are zero-based."""
        batches = range(
            epoch * self.batches_per_epoch, (epoch + 1) * self.batches_per_epoch
        )
        cycle_size = self.workers * self.local_steps
        return [
            batches[start : start + cycle_size]
            for start in range(0, len(batches), cycle_size)
        ]


@dataclass
class Progress:
    """Progress of a training run, including the number of Adam ``steps`` and the per-epoch loss ``history``."""

    steps: int = 0
    goal_met: bool = False
    history: list[dict] = field(default_factory=list)


def fit_embedder(
    images_df: DataFrame,
    run: Table,
    recipe: TrainingConfig = TrainingConfig(),
    start: Weights | None = None,
    validation: DataFrame | None = None,
    stop_after: int | None = None,
    held_out: DataFrame | None = None,
) -> Weights:
    """Train on class-balanced batches of ``images_df``, initialized from ``start`` or seeded random weights.

    After every epoch the weights, optimizer state and progress are checkpointed to ``run``, and
    training resumes from that checkpoint if it exists. ``stop_after`` caps the total number of epochs,
    including earlier calls. ``validation`` holds pixel batches from ``assign_batches``; it is scored after
    every epoch and does not affect the weights. Training is skipped if there are fewer than two classes.

    ``recipe.goal`` is evaluated on all ``held_out`` images of the configured classes, falling back to
    ``images_df`` if there are fewer than ``MIN_HELD_OUT``.
    """
    state = (
        _load_checkpoint(run, recipe)
        if run.latest()
        else _initial_state(start or network.random_weights(recipe.seed))
    )
    progress = training_progress(run)
    epochs = range(
        len(progress.history), min(recipe.epochs, stop_after or recipe.epochs)
    )
    if not epochs or progress.goal_met:
        return _weights_from_state(state)
    examples = _TrainingExamples(images_df, recipe, state)
    if len(examples.sizes) < 2:
        return _weights_from_state(state)

    if (
        held_out is None
        or filter_classes(held_out, recipe.classes).count() < MIN_HELD_OUT
    ):
        held_out = images_df
    for epoch in epochs:
        packed_state = _pack_weighted_state(state, 1, 0.0, 0.0)
        state_sum_df = images_df.sparkSession.createDataFrame(
            [(packed_state.tobytes(),)], "value binary"
        ).coalesce(1)
        for batches, rows in examples.cycles(epoch):
            state_sum_df = _run_cycle(
                rows, batches, state_sum_df, packed_state, progress.steps, recipe
            )
            progress.steps += math.ceil(len(batches) / recipe.workers)
        state, total_loss = _average_worker_states(state_sum_df.collect()[0].value)
        metrics = {
            "epoch": epoch + 1,
            "training_loss": total_loss / recipe.batches_per_epoch,
        }
        if validation is not None:
            metrics["validation_loss"] = (
                model_losses(validation, {epoch: _weights_from_state(state)})
                .collect()[0]
                .loss
            )
        logger.info("finished an epoch: %s", metrics)
        progress.history.append(metrics)
        progress.goal_met = _meets_goal(held_out, _weights_from_state(state), recipe)
        _save_checkpoint(run, recipe, state, progress)
        if progress.goal_met:
            break
    return _weights_from_state(state)


def training_progress(run: Table) -> Progress:
    return Progress(**run.properties().get("progress", {}))


def training_history(run: Table) -> DataFrame:
    """Return the ``train_loss``, ``validation_loss`` and flattened ``weights`` of each completed ``epoch``."""
    schema = (
        "epoch int, train_loss double, validation_loss double, weights array<float>"
    )
    epoch_dfs = [run.scan([], StructType.fromDDL(schema))]
    indexed_weights = F.struct(
        F.array_position(F.lit([*network.SHAPES]), F.col("layer")), "weights"
    )
    for metrics in training_progress(run).history:
        # Each epoch writes one version of the run table.
        losses = (
            F.lit(metrics.get(name)).cast("double")
            for name in ("training_loss", "validation_loss")
        )
        weights = F.flatten(F.sort_array(F.collect_list(indexed_weights))["weights"])
        epoch_dfs.append(
            run.read(run.version(metrics["epoch"])).agg(
                F.lit(metrics["epoch"]), *losses, weights
            )
        )
    return reduce(DataFrame.union, epoch_dfs)


class _TrainingExamples:
    """The images a run will sample, fetched in one table scan and materialized for reuse across cycles."""

    def __init__(self, images_df: DataFrame, recipe: TrainingConfig, state: np.ndarray):
        shuffled_df, self.sizes = shuffle_classes(
            images_df, recipe.classes, recipe.seed
        )
        samples_per_class = recipe.epochs * recipe.batches_per_epoch * recipe.per_class
        sample_count = sum(min(size, samples_per_class) for size in self.sizes.values())
        sampled_df = broadcast_if_small(
            shuffled_df.filter(F.col("position") < samples_per_class).drop("label"),
            sample_count,
        )
        self._recipe = recipe
        self._inputs = materialize(
            images_df.join(sampled_df, "image_id").select("label", "position", "pixels")
        )
        if recipe.dense_only:
            self._inputs = materialize(
                extract_features(self._inputs, _weights_from_state(state))
            )

    def cycles(self, epoch: int) -> Iterator[tuple[range, DataFrame]]:
        """Yield each cycle's batch indices and its rows, with ``step`` and ``slot`` columns."""
        recipe = self._recipe
        inputs_df = self._inputs
        cycles = self._recipe.cycles(epoch)
        if max(self.sizes.values()) > recipe.batches_per_epoch * recipe.per_class:
            # The epoch uses only a subset of the examples, so filter once to avoid a full scan per cycle.
            epoch_samples_df = self._draws(range(cycles[0].start, cycles[-1].stop))
            inputs_df = materialize(
                inputs_df.join(epoch_samples_df, ["label", "position"], "left_semi")
            )
        for batches in cycles:
            yield batches, inputs_df.join(
                self._draws(batches), ["label", "position"]
            ).drop("position")

    def _draws(self, batches: range) -> DataFrame:
        spark = self._inputs.sparkSession
        recipe = self._recipe
        return draw_positions(
            spark,
            self.sizes,
            recipe.per_class,
            batches,
            recipe.seed,
            recipe.classes_per_batch,
        )


def _meets_goal(images_df: DataFrame, weights: Weights, recipe: TrainingConfig) -> bool:
    if recipe.goal is None:
        return False
    embeddings_df = materialize(
        embed(
            filter_classes(images_df, recipe.classes).select("label", "pixels"), weights
        )
    )
    return class_separation(embeddings_df, recipe.classes).meets(recipe.goal)


def _initial_state(weights: Weights) -> np.ndarray:
    """Return a matrix whose rows are the flattened weights and Adam's two zero-initialized moments."""
    return np.pad(flatten(weights)[None], ((0, 2), (0, 0)))


def _weights_from_state(state: np.ndarray) -> Weights:
    return unflatten(state[0])


def _save_checkpoint(
    run: Table, recipe: TrainingConfig, state: np.ndarray, progress: Progress
) -> None:
    tensors_df = to_tensor_rows(
        run.spark, dict(zip(_STATE_COLUMNS, map(unflatten, state)))
    )
    run.replace(tensors_df, recipe=repr(recipe), progress=asdict(progress))


def _load_checkpoint(run: Table, recipe: TrainingConfig) -> np.ndarray:
    if (saved_recipe := run.properties()["recipe"]) != repr(recipe):
        raise ValueError(f"{run.folder} holds a run of another recipe: {saved_recipe}")
    rows = run.read().toArrow()
    return np.stack(
        [flatten(from_tensor_rows(rows, column)) for column in _STATE_COLUMNS]
    )


def _pack_weighted_state(
    state: np.ndarray, batches: int, previous_loss: float, loss: float
) -> np.ndarray:
    """Pack a worker's batch count, losses and batch-weighted state into a vector that can be summed across workers."""
    return np.append([batches, previous_loss, loss], state.astype(np.float64) * batches)


def _average_worker_states(state_sum: bytes) -> tuple[np.ndarray, float]:
    """Return the mean worker state, weighted by batch count, and the epoch's cumulative batch loss."""
    total = np.frombuffer(state_sum)
    return (total[3:] / total[0]).astype(np.float32).reshape(
        len(_STATE_COLUMNS), -1
    ), float(total[1] + total[2])


def _run_cycle(
    rows: DataFrame,
    batches: range,
    state_sum_df: DataFrame,
    template: np.ndarray,
    steps_taken: int,
    recipe: TrainingConfig,
) -> DataFrame:
    """Run one cycle from a single row of summed worker states, and return the updated row, materialized."""

    def train_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        steps = runs(partition, "step")
        state_row = next(steps)
        (local_state, previous_loss), batch_count, total_loss = (
            _average_worker_states(state_row["value"][0].as_py()),
            0,
            0.0,
        )
        for batch_count, batch in enumerate(steps, 1):
            loss, gradient = _compute_loss_and_gradients(
                _weights_from_state(local_state), batch, recipe
            )
            _adam_step(
                local_state,
                flatten(gradient),
                steps_taken + batch_count,
                recipe.learning_rate,
            )
            total_loss += loss
        yield _pack_weighted_state(
            local_state,
            batch_count,
            0.0 if state_row["worker"][0].as_py() else previous_loss,
            total_loss,
        )

    # Replicate the state to every worker as step -1, so it sorts before all batches.
    replicated_state_df = state_sum_df.selectExpr(
        "value", "-1 AS step", f"explode(sequence(0, {recipe.workers - 1})) AS worker"
    )
    rows = rows.withColumn(
        "worker", ((F.col("step") - batches.start) % recipe.workers).cast("int")
    )
    partitioned_df = rows.unionByName(
        replicated_state_df, allowMissingColumns=True
    ).repartitionById(recipe.workers, "worker")
    sorted_df = partitioned_df.sortWithinPartitions("step", "label", "slot").drop(
        "slot"
    )
    return materialize(
        sum_on_executors(sorted_df, recipe.workers, train_partition, template)
    )


def _compute_loss_and_gradients(
    weights: Weights, batch: pa.Table, recipe: TrainingConfig
) -> tuple[float, Weights]:
    """Compute one batch's loss and the gradients of the trainable tensors."""
    if recipe.dense_only:
        features = to_matrix(batch["features"])
        conv_backward = lambda feature_gradient: {}
    else:
        pixels = to_matrix(batch["pixels"], np.int16)
        rng = np.random.default_rng([recipe.seed, batch["step"][0].as_py()])
        features, conv_backward = network.convolutions(
            weights, pixels, recipe.dropout, rng
        )
    vectors, dense_backward = network.dense(weights, features)
    result = batch_loss(vectors, batch["label"].to_numpy())
    gradients, feature_gradient = dense_backward(result.gradient)
    return result.loss, gradients | conv_backward(feature_gradient)


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, step: int, learning_rate: float
) -> None:
    weights, first_moment, second_moment = state
    first_moment += (1 - _BETA_1) * (gradient - first_moment)
    second_moment += (1 - _BETA_2) * (gradient * gradient - second_moment)
    weights -= (
        learning_rate
        * math.sqrt(1 - _BETA_2**step)
        / (1 - _BETA_1**step)
        * first_moment
        / (np.sqrt(second_moment) + _EPSILON)
    )
