"""Packs many small integer records into each shuffled row, since per-row overhead is several times a record's size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from semblance.llm.buffers import (
    cut,
    flatten_bytes,
    lengths_to_offsets,
    find_equal_runs,
)

BUCKETED_SCHEMA = "bucket long, records binary"


class Records:
    """A fixed-width binary layout that stores each integer field in the fewest bytes its (min, max) bounds allow."""

    def __init__(self, *bounds: tuple[int, int]):
        self._lows = [low for low, _ in bounds]
        self._edges = lengths_to_offsets(
            np.array(
                [max(1, ((high - low).bit_length() + 7) // 8) for low, high in bounds]
            )
        )
        self._width = int(self._edges[-1])

    def pack(self, counts: np.ndarray, *fields: np.ndarray) -> pa.BinaryArray:
        """Pack records into binary values, where value ``i`` holds the next ``counts[i]`` records."""
        packed = np.empty((len(fields[0]), self._width), np.uint8)
        for values, low, start, end in zip(
            fields, self._lows, self._edges, self._edges[1:]
        ):
            packed[:, start:end] = (
                (values.astype("<i8") - low)
                .view(np.uint8)
                .reshape(-1, 8)[:, : end - start]
            )
        return cut(packed.ravel(), lengths_to_offsets(counts) * self._width).cast(
            pa.binary()
        )

    def unpack(self, column: pa.ChunkedArray) -> list[np.ndarray]:
        """Unpack all records in a column into one array per field."""
        data = np.concatenate(
            [
                flatten_bytes(column.combine_chunks())[0],
                np.zeros(self._width + 8, np.uint8),
            ]
        )
        n_records = (len(data) - 8) // self._width - 1
        return [
            (
                np.ndarray(n_records, "<u8", data, start, self._width)
                & (1 << 8 * int(end - start)) - 1
            ).view(np.int64)
            + low
            for low, start, end in zip(self._lows, self._edges, self._edges[1:])
        ]

    def counts(self, column: pa.ChunkedArray) -> np.ndarray:
        """Return the number of records in each value of a column."""
        return pc.binary_length(column).to_numpy() // self._width

    def deal(self, buckets: np.ndarray, *fields: np.ndarray) -> pa.Table:
        """Group records into one row per ``bucket``, with its ``records`` packed in ``bucket_order``."""
        order = bucket_order(buckets)
        starts, counts = find_equal_runs(buckets[order])
        records = self.pack(counts, *(values[order] for values in fields))
        return pa.table(
            {"bucket": buckets[order[starts]].astype(np.int64), "records": records}
        )


def bucket_order(buckets: np.ndarray) -> np.ndarray:
    """Return the indices of a stable sort by bucket id. Downcasting to a narrow dtype lets NumPy use radix sort."""
    return np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
