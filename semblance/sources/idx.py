"""Readers for gzipped IDX image and label files.

The functions take a DataFrame of files: ``path`` plus either ``content`` or the ``folder`` column
from ``list_files``. Gzip is not splittable, so a single task streams each file, but it buffers only
one block of records at a time and the blocks are shuffled before any per-record processing.
"""

import gzip
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from semblance.functions.pixels import unsigned_bytes
from semblance.operators.joins import broadcast_if_small
from semblance.sources.files import openers
from semblance.steps import saved

BLOCK_RECORDS = 256

# Magic numbers: the leading big-endian integer of an image file and of a label file.
_IMAGE_MAGIC = 2051
_LABEL_MAGIC = 2049

_BUFFER_BYTES = 1 << 22
_PATH_BYTES = 256
_HEADER_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "record_count": pa.int64(),
        "height": pa.int32(),
        "width": pa.int32(),
        "fault": pa.string(),
    }
)
_BLOCK_SCHEMA = pa.schema({"first_index": pa.int64(), "records": pa.list_(pa.binary())})


class _Header(NamedTuple):
    kind: str | None = None
    record_count: int | None = None
    height: int | None = None
    width: int | None = None
    fault: str | None = None

    @property
    def record_bytes(self) -> int:
        return self.height * self.width if self.kind == "image" else 1


class IdxReadResult(NamedTuple):
    """The ``records`` of valid files, and the ``path`` and ``fault`` of corrupt files in ``damaged``."""

    records: DataFrame
    damaged: DataFrame


def inspect_idx(files_df: DataFrame) -> DataFrame:
    """Return one row per file: ``kind``, ``record_count``, ``height`` and ``width`` if valid, else its ``fault``."""
    return _scan(files_df, partial(_decode, with_records=False)).drop(
        *_BLOCK_SCHEMA.names
    )


def read_idx_blocks(files_df: DataFrame) -> DataFrame:
    """Read already validated files as blocks of ``records``, each with the header fields and its ``first_index``.

    A block has ``BLOCK_RECORDS`` records unless it is the last in its file or is capped by the buffer size.
    """
    return _scan(files_df, _decode).where("records IS NOT NULL")


def read_idx(files_df: DataFrame) -> IdxReadResult:
    """Read one row per record of each valid file, with its bytes as ``record_values``. Files are decompressed once.

    A file can only be validated once fully read, so all blocks are staged and those of corrupt files are filtered out.
    """
    staged_df = saved(_scan(files_df, _decode), "idx-blocks")
    corrupt_df = staged_df.where("fault IS NOT NULL").select("path", "fault")
    blocks_df = staged_df.join(
        broadcast_if_small(corrupt_df, corrupt_df.count(), _PATH_BYTES),
        "path",
        "left_anti",
    )
    records_df = blocks_df.repartition("path", "first_index").select(
        "*", F.posexplode("records")
    )
    index = (F.col("first_index") + F.col("pos")).alias("record_index")
    values = unsigned_bytes("col").alias("record_values")
    return IdxReadResult(
        records_df.select("path", index, "kind", "height", "width", values), corrupt_df
    )


def _scan(files_df: DataFrame, read: Callable) -> DataFrame:
    """Combine each file's passthrough columns with the rows from ``read``, which yields ``(row, size in bytes)``."""
    passthrough = files_df.drop("content", "folder").schema
    schema = pa.unify_schemas([_HEADER_SCHEMA, _BLOCK_SCHEMA])

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for index, opener in enumerate(openers(batch)):
                for row, row_bytes in read(opener):
                    rows.append((index, *row))
                    buffered_bytes += row_bytes
                    if buffered_bytes > _BUFFER_BYTES:
                        yield build_output_batch(batch, rows)
                        rows, buffered_bytes = [], 0
            if rows:
                yield build_output_batch(batch, rows)

    def build_output_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        indices, *columns = zip(*rows)
        arrays = [
            pa.array(values, field.type) for values, field in zip(columns, schema)
        ]
        return pa.record_batch(
            batch.select(passthrough.names).take(list(indices)).columns + arrays,
            passthrough.names + schema.names,
        )

    return files_df.mapInArrow(
        scan_batches, StructType([*passthrough, *from_arrow_schema(schema)])
    )


def _read_header(stream: BinaryIO) -> _Header:
    magic, count = struct.unpack(">ii", stream.read(8))
    shape = struct.unpack(">ii", stream.read(8)) if magic == _IMAGE_MAGIC else ()
    if magic not in (_IMAGE_MAGIC, _LABEL_MAGIC) or min((count, *shape)) < 0:
        return _Header(fault="bad_header")
    return _Header("image" if shape else "label", count, *shape)


def _decode(
    opener: Callable[[], BinaryIO], with_records: bool = True
) -> Iterator[tuple[tuple, int]]:
    """Stream a file, yielding its readable blocks and then a row with the validation status and no records."""
    try:
        with opener() as raw, gzip.open(raw) as stream:
            header = _read_header(stream)
            record_size = 0 if header.fault else header.record_bytes
            block_records, buffer, first_index = (
                min(BLOCK_RECORDS, 1 + _BUFFER_BYTES // (record_size + 1)),
                bytearray(),
                0,
            )
            remaining_bytes = record_size * (header.record_count or 0)
            while chunk := stream.read(_BUFFER_BYTES):
                remaining_bytes -= len(chunk)
                if with_records and remaining_bytes >= 0:
                    buffer += chunk
                    while (
                        len(buffer) >= block_records * record_size
                        or buffer
                        and not remaining_bytes
                    ):
                        block, buffer[: block_records * record_size] = (
                            bytes(buffer[: block_records * record_size]),
                            b"",
                        )
                        records = [
                            block[start : start + record_size]
                            for start in range(0, len(block), record_size)
                        ]
                        yield (*header, first_index, records), len(
                            block
                        ) + 8 * block_records
                        first_index += block_records
        status = (
            _Header(fault="wrong_size")
            if remaining_bytes and not header.fault
            else header
        )
    except (gzip.BadGzipFile, EOFError, zlib.error):
        status = _Header(fault="bad_gzip")
    except struct.error:
        status = _Header(fault="bad_header")
    if with_records and not status.fault and not status.record_bytes:
        for first_index in range(0, status.record_count, BLOCK_RECORDS):
            yield (
                *status,
                first_index,
                [b""] * min(BLOCK_RECORDS, status.record_count - first_index),
            ), 8 * BLOCK_RECORDS
    yield (*status, None, None), 0
