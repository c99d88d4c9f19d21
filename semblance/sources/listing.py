"""Parallel object store listing by key range, which distributes even a single flat prefix across all tasks.

Object stores return paginated keys in ascending order from any start key. Each task lists a bounded number of keys from
a range. If more remain, it splits the remainder at prefixes estimated from the keys listed so far, and the resulting
ranges are redistributed for the next pass. The number of ranges therefore multiplies with each pass, and no prior
knowledge of the key distribution is needed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import islice, pairwise, takewhile
from os.path import commonprefix
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from semblance.session import ship_package, get_parallelism
from semblance.steps import saved

# Lazily yields the paths under a directory that sort after a given path, in ascending order.
KeyLister = Callable[[str], Iterator[str]]

KEYS_PER_RANGE = 10_000

_MAX_SPLIT_POINTS = 128
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "after": pa.string(), "until": pa.string()}
)


def list_by_ranges(
    spark: SparkSession, list_keys: KeyLister, keys_per_range: int = KEYS_PER_RANGE
) -> DataFrame:
    """List every ``path`` exactly once. A task buffers at most ``keys_per_range`` keys, and each pass is saved."""
    if keys_per_range < 2:
        raise ValueError("it takes two keys to see how a range goes on")
    ship_package(spark)

    def list_range(after: str, until: str | None) -> pa.RecordBatch:
        paths = [
            *islice(
                takewhile(
                    lambda path: until is None or path <= until, list_keys(after)
                ),
                keys_per_range,
            )
        ]
        bounds = (
            [paths[-1], *_estimate_split_points(paths, until), until]
            if len(paths) == keys_per_range
            else []
        )
        remaining_ranges = [
            {"after": start, "until": end}
            for start, end in pairwise(bounds)
            if start != end
        ]
        return pa.RecordBatch.from_pylist(
            [{"path": path} for path in paths] + remaining_ranges, _LISTING_SCHEMA
        )

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            list_range(row["after"], row["until"])
            for batch in batches
            for row in batch.to_pylist()
        )

    ranges_df = spark.range(0, 1, 1, 1).selectExpr(
        "string(NULL) path", "'' after", "string(NULL) until"
    )
    pass_dfs = []
    while range_count := ranges_df.count():
        partitioned_df = ranges_df.repartition(
            min(range_count, get_parallelism(spark)), "after"
        )
        pass_dfs.append(
            saved(
                partitioned_df.mapInArrow(
                    list_ranges, "path string, after string, until string"
                ),
                "listing",
            )
        )
        ranges_df = pass_dfs[-1].filter("path IS NULL")
    return reduce(DataFrame.union, pass_dfs).filter("path IS NOT NULL").select("path")


def get_key_lister(
    location: str, client_factory: Callable[[], Any] | None = None
) -> KeyLister | None:
    """Return a ``KeyLister`` for a directory on S3 or Google Cloud Storage, or None for other storage.

    ``client_factory`` creates the storage client inside a task. It defaults to the ``boto3`` or
    ``google-cloud-storage`` client, using the credentials available on the executor.
    """
    scheme, _, bucket_path = location.partition("://")
    bucket, _, prefix = bucket_path.rstrip("/").partition("/")
    lister_cls = {"s3": _S3KeyLister, "s3a": _S3KeyLister, "gs": _GcsKeyLister}.get(
        scheme
    )
    return lister_cls and lister_cls(
        bucket, prefix and f"{prefix}/", client_factory or lister_cls.default_client
    )


@dataclass
class _ObjectStoreKeyLister:
    bucket: str
    prefix: str
    connect: Callable[[], Any]

    @cached_property
    def client(self) -> Any:
        return self.connect()

    def __call__(self, after: str) -> Iterator[str]:
        # Skip directory markers (keys with a trailing slash).
        keys = (
            key
            for key in self.starting_at(self.prefix + after)
            if not key.endswith("/")
        )
        return (
            path for key in keys if (path := key.removeprefix(self.prefix)) != after
        )

    def starting_at(self, start_key: str) -> Iterator[str]:
        raise NotImplementedError


class _S3KeyLister(_ObjectStoreKeyLister):
    @staticmethod
    def default_client() -> Any:
        import boto3

        return boto3.client("s3")

    def starting_at(self, start_key: str) -> Iterator[str]:
        page_args = {"StartAfter": start_key}
        while page_args:
            page = self.client.list_objects_v2(
                Bucket=self.bucket, Prefix=self.prefix, **page_args
            )
            yield from (entry["Key"] for entry in page.get("Contents", ()))
            page_args = page["IsTruncated"] and {
                "ContinuationToken": page["NextContinuationToken"]
            }


class _GcsKeyLister(_ObjectStoreKeyLister):
    @staticmethod
    def default_client() -> Any:
        from google.cloud import storage

        return storage.Client()

    def starting_at(self, start_key: str) -> Iterator[str]:
        return (
            blob.name
            for blob in self.client.list_blobs(
                self.bucket, prefix=self.prefix, start_offset=start_key
            )
        )


def _estimate_split_points(paths: list[str], until: str | None) -> list[str]:
    """Return sorted split points between the last listed path and ``until`` where more keys are likely to start.

    Each is a prefix of the last path, no longer than the paths' common prefix, plus a character sampled from the paths.
    """
    last_path = paths[-1]
    common_length = len(commonprefix([paths[0], paths[-1]]))
    alphabet = {
        char for path in paths for char in path[common_length : common_length + 3]
    }
    prefixes = {
        last_path[:length] + char
        for length in range(common_length + 1)
        for char in alphabet
    }
    split_points = sorted(
        prefix
        for prefix in prefixes
        if prefix > last_path and (until is None or prefix < until)
    )
    return split_points[:: len(split_points) // _MAX_SPLIT_POINTS + 1]
