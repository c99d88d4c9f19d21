"""Class filtering, shuffling, sampling and batching.

Every random choice is a hash of the seed and an image id, so results are deterministic for a given
seed regardless of input order, partitioning or task retries.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.functions.hashing import bucket, shuffle_key
from semblance.operators.joins import broadcast_if_small, isin_filter
from semblance.operators.ranking import number_rows, top_per_group

# A prime stride visits each image in a class exactly once, provided it does not divide the class size.
_STRIDES = (104_729, 224_737, 350_377, 479_909, 611_953, 746_773, 882_377, 1_020_379)


def filter_classes(images: DataFrame, classes: Sequence[int]) -> DataFrame:
    return images.filter(F.col("label").isin(list(classes)))


def shuffle_rows(
    images: DataFrame, seed: int, partition_by: Sequence[str] = ("split",)
) -> DataFrame:
    """Add ``shuffle_position``, a contiguous zero-based row number in random order within each group."""
    return number_rows(images, partition_by, _random_order(seed), "shuffle_position")


def shard(shuffled_images: DataFrame, num_shards: int) -> DataFrame:
    """Assign shuffled rows round-robin to ``num_shards`` shards, whose sizes differ by at most 1."""
    return shuffled_images.withColumn(
        "shard", (F.col("shuffle_position") % num_shards).cast("int")
    )


def first_n_per_class(images: DataFrame, classes: Sequence[int], n: int) -> DataFrame:
    """Return the ``n`` images with the smallest ids in each of the given classes.

    Adds a one-based ``class_rank`` and a zero-based ``list_position`` that follows the order of ``classes``.
    Only ids and labels are ranked. The selected ids, at most ``n`` per class, are pushed down to the
    scan of the remaining columns, which can then skip nearly all of the table.
    """
    labels = filter_classes(images.select("image_id", "label"), classes)
    ranked = top_per_group(labels, ["label"], ["image_id"], n, "class_rank")
    selected = ranked.withColumn(
        "label", F.array_position(F.lit(list(classes)), F.col("label"))
    ).toArrow()
    selected = selected.sort_by(
        [("label", "ascending"), ("class_rank", "ascending")]
    ).drop_columns("label")
    positions = images.sparkSession.createDataFrame(
        selected.append_column(
            "list_position", pa.array(range(len(selected)), pa.int32())
        )
    )
    filtered = images.filter(isin_filter("image_id", selected["image_id"].to_pylist()))
    joined = filtered.join(broadcast_if_small(positions, len(selected)), "image_id")
    return joined.select(
        "image_id",
        "label",
        "class_rank",
        "list_position",
        *images.drop("image_id", "label").columns,
    )


def sample_per_class(
    images: DataFrame, classes: Sequence[int], n: int, seed: int
) -> DataFrame:
    """Sample up to ``n`` images from each given class without replacement, numbered from 1 in ``draw``."""
    return top_per_group(
        filter_classes(images, classes), ["label"], _random_order(seed), n, "draw"
    )


def consecutive_batches(labels: DataFrame, per_class: int) -> DataFrame:
    """Add ``batch``: batch 0 takes each class's ``per_class`` smallest ids, batch 1 the next, and so on."""
    numbered = number_rows(labels, ["label"], ["image_id"])
    return numbered.withColumn("batch", F.expr(f"position div {per_class:d}")).drop(
        "position"
    )


def balanced_batches(
    labels: DataFrame,
    classes: Sequence[int],
    per_class: int,
    steps: int,
    seed: int,
    classes_per_batch: int | None = None,
) -> DataFrame:
    """Return ``step``, ``label``, ``slot`` and ``image_id`` for batches of ``per_class`` random images per class.

    If ``classes_per_batch`` is set, each step uses a random subset of that many classes.
    """
    shuffled, class_sizes = shuffle_classes(labels, classes, seed)
    samples = draw_positions(
        labels.sparkSession,
        class_sizes,
        per_class,
        range(steps),
        seed,
        classes_per_batch,
    )
    return shuffled.join(samples, ["label", "position"]).select(
        F.col("step").cast("int"), "label", "slot", "image_id"
    )


def shuffle_classes(
    labels: DataFrame, classes: Sequence[int], seed: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return each image's random ``position`` within its class, and the size of each non-empty given class."""
    filtered = filter_classes(labels.select("image_id", "label"), classes)
    return number_rows(filtered, ["label"], _random_order(seed)), dict(
        filtered.groupBy("label").count().collect()
    )


def draw_positions(
    spark: SparkSession,
    class_sizes: Mapping[int, int],
    per_class: int,
    steps: range,
    seed: int,
    classes_per_batch: int | None = None,
) -> DataFrame:
    """Return the within-class ``position`` to sample for each ``step``, ``label`` and ``slot``, as a join key.

    Each class is traversed in order in its first epoch, then with a random offset and stride in each
    later epoch. A batch never spans two epochs, so its images are distinct if the class is large enough.
    """
    class_structs = ", ".join(
        f"struct({label:d}, {size:d}L)" for label, size in class_sizes.items()
    )
    step_classes = spark.range(steps.start, steps.stop).selectExpr(
        "id AS step",
        f"inline(CAST(array({class_structs}) AS array<struct<label: int, size: bigint>>))",
    )
    if classes_per_batch:
        step_classes = top_per_group(
            step_classes,
            ["step"],
            [shuffle_key(seed, "step", "label")],
            classes_per_batch,
        )
    slots = step_classes.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(per_class - 1)))
    )
    size = F.col("size")
    steps_per_epoch = F.expr(f"(size + {per_class - 1:d}) div {per_class:d}")
    epoch = F.floor(F.col("step") / steps_per_epoch)
    sample_index = F.col("step") % steps_per_epoch * per_class + F.col("slot")
    epoch_hash = shuffle_key(seed, "label", epoch)
    prime = F.get(F.lit(list(_STRIDES)), bucket(len(_STRIDES), epoch_hash))
    stride = F.when(size % prime == 0, 1).otherwise(prime)
    position = (
        F.when(epoch == 0, sample_index).otherwise(
            sample_index * stride + F.pmod(epoch_hash, size)
        )
        % size
    )
    samples = slots.select("step", "label", "slot", position.alias("position"))
    return broadcast_if_small(samples, len(steps) * len(class_sizes) * per_class)


def _random_order(seed: int) -> list[Column]:
    return [shuffle_key(seed, F.col("image_id").cast("bigint")), F.col("image_id")]
