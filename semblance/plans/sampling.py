"""Jobs that filter, sample and batch images for training and inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.layout import CLASSES, TRAINING_CLASSES
from semblance.model.gallery import GALLERY_PER_CLASS
from semblance.model.training import TrainingConfig
from semblance.operators import sampling
from semblance.operators.images import pack_pixels
from semblance.sources.dataset import Dataset


def filter_training_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the train split to the seven classes used for training."""
    return pack_pixels(
        sampling.filter_classes(
            Dataset(spark, data_dir).table("train_pixels"), TRAINING_CLASSES
        )
    )


def shuffle_and_shard(
    spark: SparkSession, data_dir: str, seed: int = 42, shards: int = 8
) -> DataFrame:
    """Shuffle each split deterministically and assign its rows to equal-sized, disjoint shards."""
    return sampling.shard(
        sampling.shuffle_rows(Dataset(spark, data_dir).labels(), seed), shards
    )


def first_n_per_class(
    spark: SparkSession, data_dir: str, n: int = GALLERY_PER_CLASS
) -> DataFrame:
    """Return the first ``n`` train images per class, numbered consecutively in ``CLASSES`` order."""
    return sampling.first_n_per_class(
        Dataset(spark, data_dir).images("train"), CLASSES, n
    )


def sample_per_class(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Sample twenty train images per class for the gallery and one test image per class as a query."""
    dataset = Dataset(spark, data_dir)

    def sample_split(split: str, n: int) -> DataFrame:
        sampled_df = sampling.sample_per_class(dataset.labels(split), CLASSES, n, seed)
        return sampled_df.select(
            F.lit(split).alias("split"), "label", "draw", "image_id"
        )

    return sample_split("train", GALLERY_PER_CLASS).union(sample_split("test", 1))


def balanced_batches(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return the class-balanced batches for the first training epoch."""
    labels_df = Dataset(spark, data_dir).labels("train")
    config = TrainingConfig()
    return sampling.balanced_batches(
        labels_df, config.classes, config.per_class, config.batches_per_epoch, seed
    )
