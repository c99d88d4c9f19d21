"""List, read and write raw files on the executors.

Spark's ``binaryFile`` source holds the full listing on the driver and silently skips empty files
and names that start with an underscore. Validation needs to see those files.
"""

import io
import os
import posixpath
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semblance.session import get_parallelism
from semblance.sources import filesystem
from semblance.sources.listing import KeyLister, get_key_lister, list_by_ranges

LISTING_BATCH_SIZE = 10_000

_FAN_OUT_LEVELS = 2
_MAX_CONCURRENT_REQUESTS = 16
_MAX_NAME_LENGTH = 255
_ESCAPED_NAME_PATTERN = r"(?<![^/])%(%*\.{0,2})(?![^/])"
_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "is_file": pa.bool_()})


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``path`` under ``folder``. Task retries are idempotent."""
    location = filesystem.qualify(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = Folder(location)
        for batch in batches:
            target.for_each(target.write, batch["path"], batch["content"])
        yield from ()

    files_df.select("path", "content").mapInArrow(
        write_partition, "path string"
    ).write.format("noop").mode("append").save()


def list_files(
    spark: SparkSession, folder: str, key_lister: KeyLister | None = None
) -> DataFrame:
    """List files recursively, returning the ``folder`` and relative ``path`` of each.

    Object stores are listed by key range using ``key_lister``, or the default from ``get_key_lister``. On other
    file systems, subdirectories are listed by parallel tasks that stream their entries in batches.
    """
    location = filesystem.qualify(spark, folder)
    if key_lister := key_lister or get_key_lister(location):
        paths_df = list_by_ranges(spark, key_lister).withColumn(
            "path", F.regexp_replace("path", _ESCAPED_NAME_PATTERN, "$1")
        )
        return paths_df.repartition(get_parallelism(spark), "path").select(
            F.lit(location).alias("folder"), "path"
        )

    def expand_directories(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        source = Folder(location)
        for batch in batches:
            yield batch.filter(batch["is_file"]).cast(_ENTRY_SCHEMA)
            for path in batch.filter(pc.invert(batch["is_file"]))["path"].to_pylist():
                for entries in batched(
                    source.entries(path, recursive), LISTING_BATCH_SIZE
                ):
                    yield pa.record_batch([*zip(*entries)], _ENTRY_SCHEMA)

    # Avoid starting from a literal row: Spark would estimate anything derived from it as tiny and broadcast it.
    entries_df = spark.createDataFrame([(None, False)], "path string, is_file boolean")
    for level in range(_FAN_OUT_LEVELS + 1):
        entries_df = entries_df.mapInArrow(
            partial(expand_directories, recursive=level == _FAN_OUT_LEVELS),
            entries_df.schema,
        )
        entries_df = entries_df.repartition(get_parallelism(spark), "path")
    return entries_df.filter("is_file").select(F.lit(location).alias("folder"), "path")


def find_files(paths_df: DataFrame, folder: str) -> DataFrame:
    """Like ``list_files``, but check only the given ``path`` values. Runs in parallel even for a flat directory."""
    location = filesystem.qualify(paths_df.sparkSession, folder)

    def filter_existing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = Folder(location)
        for batch in batches:
            yield batch.filter(source.for_each(source.holds, batch["path"]))

    repartitioned_df = paths_df.select("path").repartition(
        get_parallelism(paths_df.sparkSession), "path"
    )
    return repartitioned_df.mapInArrow(filter_existing, repartitioned_df.schema).select(
        F.lit(location).alias("folder"), "path"
    )


def file_content(spark: SparkSession, folder: str, path: Column | str) -> Column:
    """Return a column with the bytes of the file at ``path`` under ``folder``, or null if the file is missing."""
    location = filesystem.qualify(spark, folder)

    @F.arrow_udf("binary")
    def fetch(paths: pa.Array) -> pa.Array:
        source = Folder(location)
        return pa.array(source.for_each(source.read, paths), pa.binary())

    return fetch(path)


def read_files(
    spark: SparkSession, folder: str, key_lister: KeyLister | None = None
) -> DataFrame:
    """Return the ``path`` and ``content`` of every file under ``folder``."""
    return list_files(spark, folder, key_lister).select(
        "path", file_content(spark, folder, "path").alias("content")
    )


def openers(batch: pa.RecordBatch) -> list[Callable[[], BinaryIO]]:
    """Return a stream opener per row for use inside a task, backed by ``content`` or by ``folder`` and ``path``."""
    if "content" in batch.schema.names:
        return [
            partial(io.BytesIO, content) for content in batch["content"].to_pylist()
        ]
    locations = batch["folder"].to_pylist()
    folders = {location: Folder(location) for location in set(locations)}
    return [
        partial(folders[location].open, path)
        for location, path in zip(locations, batch["path"].to_pylist())
    ]


class Folder:
    """Executor-side directory handle. Paths come from input data, so they are escaped to prevent path traversal."""

    def __init__(self, location: str):
        scheme, _, rest = location.partition(":")
        self._system, self._root = fs.FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}:{quote(rest, safe='/:@')}"
        )
        self._made: set[str] = set()

    def for_each(self, operation: Callable, *columns: pa.Array) -> list:
        """Apply a file operation to every row, using a thread pool on remote storage to hide latency."""
        arguments = [column.to_pylist() for column in columns]
        if isinstance(self._system, fs.LocalFileSystem):
            return list(map(operation, *arguments))
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            return list(pool.map(operation, *arguments))

    def holds(self, path: str) -> bool:
        is_valid_path = (
            "\0" not in path
            and max(map(len, path.encode().split(b"/"))) <= _MAX_NAME_LENGTH
        )
        return is_valid_path and self._system.get_file_info(self._locate(path)).is_file

    def open(self, path: str) -> BinaryIO:
        return self._system.open_input_stream(self._locate(path), compression=None)

    def read(self, path: str) -> bytes | None:
        try:
            with self.open(path) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def create(self, path: str) -> BinaryIO:
        full_path = self._locate(path)
        if (parent_dir := posixpath.dirname(full_path)) not in self._made:
            self._system.create_dir(parent_dir)
            self._made.add(parent_dir)
        return self._system.open_output_stream(full_path, compression=None)

    def write(self, path: str, content: bytes) -> None:
        with self.create(path) as stream:
            stream.write(content)

    def rename(self, path: str, new_path: str) -> None:
        self._system.move(self._locate(path), self._locate(new_path))

    def entries(self, path: str | None, recursive: bool) -> Iterator[tuple[str, bool]]:
        """Yield ``(relative_path, is_file)`` for each entry under ``path``, or under the root if ``path`` is None."""
        for name, is_file in self._names(
            self._root if path is None else self._locate(path)
        ):
            relative_path = (
                _unescape(name) if path is None else f"{path}/{_unescape(name)}"
            )
            yield relative_path, is_file
            if recursive and not is_file:
                yield from self.entries(relative_path, recursive)

    def _names(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_file)``. Local listings are streamed; PyArrow loads others in full (HDFS caps their size)."""
        if not isinstance(self._system, fs.LocalFileSystem):
            entries = self._system.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
            yield from ((info.base_name, info.is_file) for info in entries)
        elif os.path.isdir(folder):
            with os.scandir(folder) as entries:
                yield from ((entry.name, entry.is_file()) for entry in entries)

    def _locate(self, path: str) -> str:
        return "/".join([self._root, *map(_escape, path.split("/"))])


def _escape(name: str) -> str:
    """Escape special path segments, such as ``..``, by prefixing them with a percent sign."""
    return f"%{name}" if name.lstrip("%") in ("", ".", "..") else name


def _unescape(name: str) -> str:
    return name[1:] if name.lstrip("%") in ("", ".", "..") else name
