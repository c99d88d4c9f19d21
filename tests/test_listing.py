"""Tests for key-range listing, using a fake object store that runs in each task's process."""

import json
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from semblance.operators.pictures import read_png
from semblance.sources.dataset import Dataset
from semblance.sources.files import read_files, write_files
from semblance.sources.listing import get_key_lister, list_by_ranges
from tests.helpers import collect_by_key

PAGE_SIZE = 100


def make_fake_store_connector(names, log_dir=None, failing=False):
    """Return a client factory for a fake bucket. Each page served is logged to ``log_dir``, if given."""
    names, page_size = sorted(names), PAGE_SIZE

    def fetch_page(start, prefix):
        task = TaskContext.get()
        page = [
            name for name in names[start : start + page_size] if name.startswith(prefix)
        ]
        if failing and task.attemptNumber() == 0 and start > page_size:
            raise ConnectionError("the store is away")
        if log_dir:
            (log_dir / uuid.uuid4().hex).write_text(
                json.dumps([task.stageId(), task.taskAttemptId(), len(page)])
            )
        return page

    def list_objects_v2(Bucket, Prefix, StartAfter="", ContinuationToken=None):
        page = fetch_page(bisect_right(names, ContinuationToken or StartAfter), Prefix)
        response = (
            {
                "Contents": [{"Key": name} for name in page],
                "NextContinuationToken": page[-1],
            }
            if page
            else {}
        )
        return response | {"IsTruncated": len(page) == page_size}

    def list_blobs(bucket, prefix, start_offset):
        start = bisect_left(names, start_offset)
        while page := fetch_page(start, prefix):
            yield from (SimpleNamespace(name=name) for name in page)
            start += len(page)

    return lambda: SimpleNamespace(
        list_objects_v2=list_objects_v2, list_blobs=list_blobs
    )


def collect_listed_paths(spark, key_lister, keys_per_range) -> list[str]:
    return sorted(
        list_by_ranges(spark, key_lister, keys_per_range).toArrow()["path"].to_pylist()
    )


def test_flat_directory_listing_is_distributed_across_tasks(spark, tmp_path):
    paths = [f"images/train/{image_id}.png" for image_id in range(40_000)]
    key_lister = get_key_lister(
        "s3a://bucket/shop/",
        make_fake_store_connector([f"shop/{path}" for path in paths], tmp_path),
    )
    assert collect_listed_paths(spark, key_lister, 500) == sorted(paths)

    pages = [json.loads(log_file.read_text()) for log_file in tmp_path.iterdir()]
    keys_per_task = Counter()
    for _, task, size in pages:
        keys_per_task[task] += size
    assert len({stage for stage, _, _ in pages}) <= 5
    assert (
        keys_per_task.total() < 2 * len(paths)
        and max(keys_per_task.values()) < len(paths) / 3
    )


@pytest.mark.parametrize("scheme", ["s3", "gs"])
def test_edge_case_keys_are_listed_once_despite_transient_failures(spark, scheme):
    paths = [
        *("a" * length for length in range(1, 60)),
        *(f"{number:x}" for number in range(4096, 4500)),
    ]
    paths += ["_hidden", " ", "é/ü.png", "\uffff", "🙂", "deep/er/still", "deep.txt"]
    names = [
        "sho",
        "shop.txt",
        "shop/",
        "shop/deep/",
        "shop2/x",
        *(f"shop/{path}" for path in paths),
    ]
    assert collect_listed_paths(
        spark,
        get_key_lister(
            f"{scheme}://bucket/shop", make_fake_store_connector(names, failing=True)
        ),
        30,
    ) == sorted(paths)


def test_handles_empty_bucket_and_unsupported_schemes(spark):
    assert (
        collect_listed_paths(
            spark, get_key_lister("gs://bucket", make_fake_store_connector([])), 10
        )
        == []
    )
    assert get_key_lister("hdfs://cluster/shop") is get_key_lister("file:/shop") is None


def test_filesystem_and_bucket_listings_yield_same_images(spark, data_dir, tmp_path):
    folder = Dataset(spark, data_dir).unpack("png_files", str(tmp_path))
    write_files(
        spark.createDataFrame([("../%./.x//%", b"")], "path string, content binary"),
        folder,
    )
    names = [
        file.relative_to(tmp_path).as_posix()
        for file in tmp_path.rglob("*")
        if file.is_file()
    ]
    bucket_images = collect_by_key(
        read_png(
            read_files(
                spark,
                folder,
                get_key_lister("s3://bucket", make_fake_store_connector(names)),
            )
        )
    )
    assert bucket_images == collect_by_key(read_png(read_files(spark, folder))) and len(
        bucket_images
    ) == len(names)
