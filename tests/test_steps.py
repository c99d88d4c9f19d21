"""Check driver memory retention between the steps of a long-running job."""

import re
from pathlib import Path

from semblance.steps import IntermediateTables


def test_saving_a_step_releases_freed_driver_memory_to_os(spark):
    status_path = Path(
        f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/status"
    )
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory

    def read_rss_bytes() -> int:
        return 1024 * int(re.search(r"RssAnon:\s+(\d+)", status_path.read_text())[1])

    with IntermediateTables(spark, "memory") as tables:
        tables.save(spark.range(0, 1, 1, 1))
        blocks = [allocate(100_000) for _ in range(5000)]
        for block in blocks:
            fill(block, 1, 100_000)
        # Keep some blocks allocated to fragment the heap, so the allocator cannot simply trim it from the top.
        live_blocks = blocks[49::50]
        for block in {*blocks} - {*live_blocks}:
            free(block)
        rss_before = read_rss_bytes()
        tables.save(spark.range(0, 1, 1, 1))
        released_bytes = rss_before - read_rss_bytes()
    for block in live_blocks:
        free(block)
    assert released_bytes > 250e6
