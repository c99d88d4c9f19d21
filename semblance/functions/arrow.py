"""Conversions between Arrow columns and NumPy matrices for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from semblance.workers import frees_memory

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(column: ArrowColumn, dtype: DTypeLike = np.float32) -> np.ndarray:
    """Convert a column of equal-length lists, or of ``to_bytes`` output, to a matrix with one row per value."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        lengths = pc.binary_length(column)
        values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    else:
        lengths = pc.list_value_length(column)
        values = (
            pc.list_flatten(column)
            .to_numpy(zero_copy_only=False)
            .astype(dtype, copy=False)
        )
    if column.null_count or pc.min(lengths) != pc.max(lengths):
        raise ValueError("a matrix needs rows that are all equally long")
    return values.reshape(len(column), -1 if len(column) else 0)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to bytes. Spark copies binary values in bulk, but lists element by element."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(row_bytes), len(matrix), buffers).cast(
        pa.binary()
    )


def pack_vectors(vectors: Column | str) -> Column:
    """Serialize a Spark column of vectors to binary using ``to_bytes``."""

    @F.arrow_udf("binary")
    @frees_memory
    def pack(column: pa.Array) -> pa.Array:
        return to_bytes(to_matrix(column))

    return pack(vectors)


def to_pairs(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values."""
    lengths = pc.list_value_length(column).to_numpy()
    return (
        np.repeat(np.arange(len(column)), lengths),
        pc.list_flatten(column).to_numpy(),
    )


def from_pairs(
    rows: np.ndarray, values: np.ndarray | pa.Array, row_count: int
) -> pa.ListArray:
    """Rebuild a list column from the output of ``to_pairs``. ``rows`` must be sorted in ascending order."""
    offsets = np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def repeat_with_index(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each position ``i`` repeated ``counts[i]`` times, with a parallel index from 0 to ``counts[i] - 1``."""
    positions = np.repeat(np.arange(len(counts)), counts)
    return (
        positions,
        np.arange(len(positions)) - (np.cumsum(counts) - counts)[positions],
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of at most ``rows`` rows."""
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Group a partition's batches into one table per key. The partition must be sorted by ``key``."""
    pending, pending_key = [], None
    for batch in batches:
        keys, starts, counts = np.unique(
            np.asarray(batch[key]), return_index=True, return_counts=True
        )
        for value, start, count in zip(keys, starts, counts):
            if pending and value != pending_key:
                yield pa.Table.from_batches(pending)
                pending = []
            pending.append(batch.slice(start, count))
            pending_key = value
    if pending:
        yield pa.Table.from_batches(pending)
