"""Tables partitioned on disk by ``shard``. Tasks read shards directly, so only the other side of a join is shuffled.

Shard directories are assigned round-robin to a few bands, so a job that consumes a table can delete it band by band.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.session import trim_driver_native_memory, temporary_settings
from semblance.sources import filesystem
from semblance.sources.files import Folder
from semblance.steps import STEP_SETTINGS

BAND = "band"

_BANDS = 2
_SHARDS_PER_TASK = 16


@dataclass(frozen=True)
class StoredShards:
    """A Parquet table on shared storage and the ids of its non-empty shards."""

    folder: str
    filled: frozenset[int]

    @classmethod
    def write(cls, rows: DataFrame, path: str) -> Self:
        """Append sharded rows to the table at ``path``, creating it if needed, and return the whole table."""
        spark = rows.sparkSession
        path = filesystem.qualify(spark, path)
        with temporary_settings(spark, STEP_SETTINGS):
            writer = rows.withColumn(BAND, F.col("shard") % _BANDS).write.option(
                "parquet.enable.dictionary", "false"
            )
            writer.parquet(path, "append", [BAND, "shard"], "zstd")
        trim_driver_native_memory(spark)
        band_dirs = [
            f"{path}/{name}"
            for name in filesystem.list_subfolders(spark, path)
            if "=" in name
        ]
        shard_dirs = [
            name
            for band_dir in band_dirs
            for name in filesystem.list_subfolders(spark, band_dir)
        ]
        return cls(
            path, frozenset(int(name.removeprefix("shard=")) for name in shard_dirs)
        )

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        """Read one shard from within a task, yielding single-row batches without the ``shard`` column."""
        if shard not in self.filled:
            return
        folder = Folder(self.folder)
        for path, _ in folder.entries(f"{BAND}={shard % _BANDS}/shard={shard}", False):
            if path.endswith(".parquet"):
                yield from pq.ParquetFile(pa.py_buffer(folder.read(path))).iter_batches(
                    1, use_threads=False
                )


def split_into_bands(shards: int) -> list[range]:
    """Return the shard ids in each band, indexed by band number."""
    return [range(band, shards, _BANDS) for band in range(min(shards, _BANDS))]


def map_shards(
    spark: SparkSession,
    shards: range,
    func: Callable[[int], Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard id on the executors and return the output as a DataFrame."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                for table in func(shard):
                    yield from table.to_batches()

    n_partitions = max(
        min(len(shards), spark.sparkContext.defaultParallelism),
        len(shards) // _SHARDS_PER_TASK,
    )
    return spark.range(shards.start, shards.stop, shards.step, n_partitions).mapInArrow(
        map_partition, schema
    )
