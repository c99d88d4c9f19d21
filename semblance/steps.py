"""Checkpointing for long jobs: each step is written to shared storage so that later failures do not recompute it."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from semblance.scratch import new_folder
from semblance.session import trim_driver_native_memory, temporary_settings
from semblance.sources import filesystem

STEP_SETTINGS = {
    # Shuffle files are not needed once a step is written. By default Spark keeps them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker holds several copies of a batch outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_ROW_GROUP_BYTES = 16 << 20


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows as Parquet to a new directory on shared storage and read them back. The directory is not deleted."""
    return _write_and_read(rows, new_folder(rows.sparkSession, purpose))


class IntermediateTables:
    """Context manager for intermediate tables, stored in a new directory on shared storage and deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_folder(spark, purpose)
        self._numbers = count()
        self._folders: list[str] = []
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._remove(self._folder)

    def new_folder(self) -> str:
        """Allocate an unused path for files that tasks write directly. It is deleted on exit."""
        self._folders.append(path := f"{self._folder}/{next(self._numbers)}")
        return path

    def save(self, rows: DataFrame, *superseded_dfs: DataFrame) -> DataFrame:
        """Write rows and read them back, then delete ``superseded_dfs``, which must be results of earlier calls."""
        path = self.new_folder()
        saved_df = _write_and_read(rows, path)
        self._tables[saved_df] = path
        for superseded_df in superseded_dfs:
            self._remove(self._tables.pop(superseded_df))
        return saved_df

    def drop_partition(self, column: str, partition_id: int) -> None:
        """Delete a partition from each of this instance's tables that is partitioned by ``column``."""
        for path in self._folders:
            self._remove(f"{path}/{column}={partition_id:d}")

    def _remove(self, path: str) -> None:
        fs, resolved_path = filesystem.resolve(self._spark, path)
        fs.delete(resolved_path, True)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with temporary_settings(rows.sparkSession, STEP_SETTINGS):
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    trim_driver_native_memory(rows.sparkSession)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
