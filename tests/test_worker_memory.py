"""Tests for memory retained by Python workers after a task completes."""

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest

from semblance.workers import frees_memory
from tests.helpers import rows


@pytest.mark.skipif(
    not Path("/proc/self/status").exists(),
    reason="reads the memory of a process from Linux",
)
@pytest.mark.parametrize("by_group", [False, True])
def test_worker_returns_freed_memory_to_os(spark, by_group):
    retained_buffers = []

    def get_rss_bytes() -> int:
        return 1024 * int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )

    @frees_memory
    def process_group(group: pa.Table) -> pa.Table:
        # Retain a few buffers so the allocator cannot trim the heap automatically.
        buffers = [b"x" * (60_000 + i) for i in range(3000)]
        retained_buffers.extend(buffers[::-100])
        return pa.table({"peak": [get_rss_bytes()]})

    @frees_memory
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from process_group.__wrapped__(
            pa.Table.from_batches(batches)
        ).to_batches()

    def measure_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        [result_batch] = (
            process_group(pa.Table.from_batches(batches)).to_batches()
            if by_group
            else process_batches(batches)
        )
        yield result_batch.append_column("afterwards", pa.array([get_rss_bytes()]))

    [(peak_rss, final_rss)] = rows(
        spark.range(1, numPartitions=1).mapInArrow(
            measure_memory, "peak long, afterwards long"
        )
    )
    assert peak_rss - final_rss > 150e6


def test_frees_memory_preserves_grouping_key_parameter(spark):
    @frees_memory
    def count_rows(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.table({"half": [key[0].as_py()], "size": [len(group)]})

    grouped = spark.range(5).selectExpr("id % 2 AS half", "id").groupBy("half")
    assert sorted(rows(grouped.applyInArrow(count_rows, "half long, size long"))) == [
        (0, 3),
        (1, 2),
    ]
