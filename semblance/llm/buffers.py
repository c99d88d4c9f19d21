"""Utilities for processing text columns as flat NumPy buffers on executors."""

from collections.abc import Iterable, Iterator
from hashlib import shake_128

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def deterministic_uint64s(seed: str, count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are stable across processes and releases."""
    return np.frombuffer(shake_128(seed.encode()).digest(8 * count), "<u8")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of data in ``column``. Larger values are kept whole."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        yield from (
            batch.slice(start, num_rows)
            for start, num_rows in zip(*find_equal_runs(ends // target_bytes))
        )


def coalesce_tables(tables: Iterable[pa.Table], rows: int) -> Iterator[pa.Table]:
    """Concatenate consecutive tables to at least ``rows`` rows each. The last may be smaller, but is never empty."""
    pending, num_rows = [], 0
    for table in tables:
        pending.append(table)
        if (num_rows := num_rows + len(table)) >= rows:
            yield pa.concat_tables(pending).combine_chunks()
            pending, num_rows = [], 0
    if num_rows:
        yield pa.concat_tables(pending).combine_chunks()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one byte buffer and its ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of ``values`` split at the given ascending offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate possibly overlapping ranges of ``values``, returning the result and the range offsets within it."""
    offsets = lengths_to_offsets(ends - starts)
    return (
        values[
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        ],
        offsets,
    )


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )
    return starts, np.diff(starts, append=len(values))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace, returning a flat array of words and each text's offsets into it."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    empty_indices = np.flatnonzero(
        words.indices.to_numpy() == words.dictionary.index("").as_py()
    )
    offsets = word_lists.offsets.to_numpy()
    non_empty = pa.DictionaryArray.from_arrays(
        np.delete(words.indices.to_numpy(), empty_indices), words.dictionary
    )
    return non_empty, offsets - np.searchsorted(empty_indices, offsets)


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))[
        words.indices.to_numpy()
    ]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a group id for each value, assigned in order of first appearance, and the unique values."""
    return pd.factorize(values, size_hint=len(values) // 2)


def group_minima(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group, indexed by group id."""
    minima = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima


def group_any(group_ids: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Return whether any flag is set in each group, indexed by group id."""
    flagged = np.zeros(group_ids.max(initial=-1) + 1, bool)
    flagged[group_ids[flags]] = True
    return flagged
