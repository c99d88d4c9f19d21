"""Reader for a dataset directory, which holds one Parquet table, ``<name>.parquet``, per catalogue input."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.functions.vectors import is_valid_vector
from semblance.layout import PIXELS_PER_IMAGE, SPLITS
from semblance.operators.images import pack_pixels
from semblance.operators.joins import broadcast_if_small
from semblance.session import ship_package
from semblance.sources import filesystem
from semblance.sources.files import write_files

_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content binary"
_LABELS_SCHEMA = "image_id bigint, label bigint"
_WIDE_PIXELS_SCHEMA = ", ".join(
    [_LABELS_SCHEMA, *(f"pixel_{index} bigint" for index in range(PIXELS_PER_IMAGE))]
)
_VECTORS_SCHEMA = "image_id bigint, embedding array<float>"

# Timestamps are UTC, stored without a time zone.
SCHEMAS = {
    "idx_files": _FILES_SCHEMA,
    "idx_manifest": (
        "entry_id bigint, image_file string, label_file string, split string, first_id bigint, row_count bigint"
    ),
    "train_pixels": _WIDE_PIXELS_SCHEMA,
    "test_pixels": _WIDE_PIXELS_SCHEMA,
    "png_files": _FILES_SCHEMA,
    "image_embeddings": _VECTORS_SCHEMA,
    "staged_embeddings": _VECTORS_SCHEMA,
    "embedding_changes": f"{_VECTORS_SCHEMA}, change_type string, commit_version bigint, committed_at timestamp_ntz",
    "embeddings": "vec_id bigint, embedding array<float>",
    "recommend_requests": (
        "request_id bigint, received_at timestamp_ntz, logged_at timestamp_ntz, caller_id bigint, body string"
    ),
    "search_requests": (
        "search_id bigint, query_vector array<float>, filter_image_id bigint, filter_label int, "
        "result_columns array<string>, num_results int, received_at timestamp_ntz"
    ),
    "model_versions": "model_name string, version string, run_id string, created_at timestamp_ntz",
    "model_weights": "version string, layer string, shape array<int>, weights array<float>",
}

# Spark's default minimum and maximum split sizes for a file scan, in bytes.
_SMALLEST_SPLIT = 4 << 20
_LARGEST_SPLIT = 128 << 20


class Dataset:
    """Reads the input tables with their declared schemas.

    Pass ``spread=True`` before expensive per-row work to repartition a table that has too few input
    splits to use every core. Tables with enough splits are not shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        self.spark = spark
        self.folder = folder

    def table(self, table_name: str, spread: bool = False) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self._location(table_name)
        )
        return self._spread(df, table_name) if spread else df

    def images(self, split: str | None = None, spread: bool = False) -> DataFrame:
        """Return ``image_id``, ``label`` and ``pixels`` for one split, or for both with a ``split`` column."""
        if split is None:
            return union_splits(lambda split: self.images(split, spread))
        df = pack_pixels(self.table(f"{split}_pixels"))
        return self._spread(df, f"{split}_pixels") if spread else df

    def labels(self, split: str | None = None, spread: bool = False) -> DataFrame:
        """Return the same rows as ``images`` without the ``pixels`` column."""
        if split is None:
            return union_splits(lambda split: self.labels(split, spread))
        df = self.spark.read.schema(_LABELS_SCHEMA).parquet(
            self._location(f"{split}_pixels")
        )
        df = df.select("image_id", F.col("label").cast("int"))
        return self._spread(df, f"{split}_pixels") if spread else df

    def vectors(self) -> DataFrame:
        """Return the stored vectors that are valid and therefore searchable."""
        return self.table("image_embeddings").filter(is_valid_vector("embedding"))

    def labelled_vectors(self) -> DataFrame:
        """Left join ``vectors`` to the train labels; ``label`` is null for unmatched ids."""
        labels_df = self.labels("train")
        return self.vectors().join(
            broadcast_if_small(labels_df, labels_df.count()), "image_id", "left"
        )

    def unpack(self, table_name: str, output_dir: str) -> str:
        """Extract the files archived in a table to ``output_dir`` and return that path."""
        write_files(self.table(table_name, spread=True), output_dir)
        return output_dir

    def _location(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _spread(self, rows: DataFrame, table_name: str) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        num_files, total_bytes = filesystem.get_storage_usage(
            self.spark, self._location(table_name)
        )
        num_partitions = max(num_files, total_bytes // _LARGEST_SPLIT)
        if num_partitions < num_cores <= total_bytes // _SMALLEST_SPLIT:
            # The scan has enough partitions, but only those containing the start of a row group are non-empty.
            num_partitions = (
                self.table(table_name).select(F.spark_partition_id()).distinct().count()
            )
        return rows.repartition(num_cores) if num_partitions < num_cores else rows


def union_splits(read_split: Callable[[str], DataFrame]) -> DataFrame:
    """Union the DataFrames of all splits, adding ``split`` as the first column."""
    return reduce(
        DataFrame.union,
        [
            read_split(split).select(F.lit(split).alias("split"), "*")
            for split in SPLITS
        ],
    )
