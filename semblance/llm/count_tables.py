"""Count tables with 64-bit keys, packed with many entries per Spark row.

Most n-grams in a corpus occur once, so one row per n-gram would take several times the space of the text itself.
Instead, each count takes one byte, and only the few that overflow are stored separately at full width.
"""

import numpy as np
import pyarrow as pa

from semblance.llm.buffers import cut, find_equal_runs

SCHEMA = "shard int, keys binary, small binary, large binary"

_OVERFLOW_MARKER = 255
_INT32_COUNT_LIMIT = 1 << 30

Rows = pa.Table | pa.RecordBatch


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return each key's shard id by partitioning the key space into ``shards`` equal ranges."""
    return ((keys >> 32) * shards >> 32).astype(np.int32)


def pack(
    shards: np.ndarray, keys: np.ndarray, counts: np.ndarray | None = None
) -> pa.Table:
    """Pack each run of entries with the same shard id into one ``SCHEMA`` row.

    Each entry has one or more keys and, optionally, counts.
    """
    starts, _ = find_equal_runs(shards)
    offsets = np.append(starts, len(shards))
    columns = {"keys": cut(keys.ravel(), offsets * np.prod(keys.shape[1:], dtype=int))}
    if counts is not None:
        offsets = offsets * counts.shape[1]
        counts = counts.ravel()
        small = counts.astype(np.uint8)
        overflow_indices = np.flatnonzero(counts >= _OVERFLOW_MARKER)
        small[overflow_indices] = _OVERFLOW_MARKER
        columns["small"] = cut(small, offsets)
        columns["large"] = cut(
            counts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, offsets),
        )
    return pa.table(
        {"shard": shards[starts]}
        | {name: column.cast(pa.binary()) for name, column in columns.items()}
    )


def decode_numbers(
    rows: Rows, column: str = "keys", dtype: type = np.uint64
) -> np.ndarray:
    """Decode a binary column into one flat array of ``dtype``."""
    return np.frombuffer(b"".join(rows[column].to_numpy(zero_copy_only=False)), dtype)


def decode_counts(rows: Rows, width: int) -> np.ndarray:
    """Decode ``width`` counts per entry, as int32 unless a large count requires int64."""
    small = decode_numbers(rows, "small", np.uint8)
    large = decode_numbers(rows, "large", np.int64)
    counts = small.astype(
        np.int32 if large.max(initial=0) < _INT32_COUNT_LIMIT else np.int64
    )
    counts[small == _OVERFLOW_MARKER] = large
    return counts.reshape(-1, width)


def encode_shard(shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Encode the output of ``sum_by_key`` as a single row for storage.

    Keys are delta-encoded and split into byte planes, so the zero high bytes are contiguous.
    """
    byte_planes = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return pack(
        np.full(len(keys), shard, np.int32), byte_planes.ravel().view(np.uint64), counts
    )


def decode_shard(row: Rows, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the keys and counts of a row produced by ``encode_shard``."""
    deltas = (
        decode_numbers(row, "keys", np.uint8).reshape(8, -1).T.ravel().view(np.uint64)
    )
    return deltas.cumsum(), decode_counts(row, width)


def sum_by_group(
    group_ids: np.ndarray, counts: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of ``counts`` by group id."""
    sums = np.empty((num_groups, counts.shape[1]), np.int64)
    for i, column in enumerate(counts.T):
        sums[:, i] = np.bincount(group_ids, column, num_groups)
    return sums


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, the indices that sort all keys, and a mask of first occurrences in that order.

    ``sort`` is several times faster than ``argsort``, so each key's index is packed into its low bits before sorting.
    The rare keys that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~index_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        correction = np.argsort(keys, kind="stable")
        keys, order = keys[correction], order[correction]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return keys.compress(is_first), order, is_first


def rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the zero-based dense rank of each input key."""
    (unique_keys, order, is_first), ranks = _sort_and_group_keys(keys), np.empty(
        len(keys), np.int64
    )
    ranks[order] = is_first.cumsum() - 1
    return unique_keys, ranks


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and their summed counts.

    Most keys occur once, so each sum starts from the first occurrence and only duplicates are added.
    """
    (unique_keys, order, is_first), counts = _sort_and_group_keys(
        keys
    ), np.ascontiguousarray(counts)
    sums = counts.take(order.compress(is_first), axis=0).astype(np.int64, copy=False)
    duplicates = np.flatnonzero(~is_first)
    for totals, increments in zip(
        sums.T, counts.take(order[duplicates], axis=0).T.astype(np.int64, order="C")
    ):
        np.add.at(totals, duplicates - np.arange(1, len(duplicates) + 1), increments)
    return unique_keys, sums


def find(keys: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search ``sorted_keys`` for ``keys``, returning the matching indices in ``keys`` and in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, keys)
    matches = np.flatnonzero(positions < len(sorted_keys))
    matches = matches[sorted_keys[positions[matches]] == keys[matches]]
    return matches, positions[matches]


def lookup_counts(
    keys: np.ndarray, sorted_keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Look up the counts of ``keys`` in the output of ``sum_by_key``, returning 0 for missing keys."""
    matches, positions = find(keys, sorted_keys)
    table, row_indices = stack_counts(
        len(keys), (matches, counts.take(positions, axis=0))
    )
    return table.take(row_indices, axis=0)


def stack_counts(
    num_positions: int, *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Stack ``(positions, counts)`` pairs into one table, returning it and the row index for each position.

    Positions without counts map to a row of zeros.
    """
    positions, counts = zip(*parts)
    table = np.concatenate(
        [*counts, np.zeros((1, counts[0].shape[1]), counts[0].dtype)]
    )
    row_indices = np.full(num_positions, len(table) - 1)
    row_indices[np.concatenate(positions)] = np.arange(len(table) - 1)
    return table, row_indices
