"""Tables stored as one directory per partition, so that reads and writes touch only the partitions they need.

A version lists directories. A write creates new ones for the affected partitions and reuses all others.
"""

import math
import uuid
from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from semblance.functions.hashing import bucket
from semblance.operators.joins import broadcast_if_small, fetch_by_keys
from semblance.scratch import materialize
from semblance.sources import filesystem
from semblance.sources.tables import Table, Version

# A page is the smallest unit Parquet reads from a column, so its size determines the cost of a point lookup.
PAGE_ROWS = 256


class PartitionedTable(Table):
    """A table whose parts are partition directories with integer ids."""

    def read_partitions(
        self, partition_ids: Iterable[int], version: Version
    ) -> DataFrame:
        """Read the given partitions without opening or listing any other directory."""
        selected_ids = set(partition_ids)
        return self.scan(
            [
                part
                for part in version.parts
                if _parse_partition_number(part) in selected_ids
            ],
            version.schema,
        )

    def rewritten(self, version: Version, other: Version) -> DataFrame:
        """Read the parts of ``version`` that are not shared with ``other``."""
        return self.scan(sorted({*version.parts} - {*other.parts}), version.schema)

    def stage_partitions(
        self, rows: DataFrame, partition_col: Column, order: Sequence[str]
    ) -> list[str]:
        """Like ``stage``, with one part per ``partition_col`` value. Skewed partitions are split across tasks."""
        dir_name = f"rows-{uuid.uuid4().hex[:12]}"
        sorted_df = (
            rows.withColumn("part", partition_col)
            .hint("rebalance", "part")
            .sortWithinPartitions("part", *order)
        )
        writer = sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.partitionBy("part").parquet(f"{self.folder}/{dir_name}")
        return [
            f"{dir_name}/{subdir}"
            for subdir in filesystem.list_subfolders(
                self.spark, f"{self.folder}/{dir_name}"
            )
        ]

    def parts_outside(
        self, partition_ids: Iterable[int], version: Version
    ) -> list[str]:
        """Return the parts that are retained when the given partitions are overwritten."""
        overwritten_ids = set(partition_ids)
        return [
            part
            for part in version.parts
            if _parse_partition_number(part) not in overwritten_ids
        ]


class Buckets(NamedTuple):
    """A bucketing scheme that groups keys into ranges of ``width`` and hashes the ranges into ``count`` buckets.

    This avoids hot buckets for any key distribution, while a batch of consecutive keys still maps to few buckets.
    """

    count: int = 1
    width: int = 1

    @classmethod
    def for_rows(cls, rows: int, min_bucket_rows: int) -> "Buckets":
        """Choose a scheme whose bucket count and bucket size both scale with the square root of the row count."""
        bucket_size = max(min_bucket_rows, math.isqrt(rows))
        return cls(max(1, rows // bucket_size), max(1, bucket_size // 4))

    def of(self, key: Sequence[str]) -> Column:
        return bucket(self.count, *key[:-1], F.expr(f"{key[-1]} div {self.width}"))


class KeyedTable(PartitionedTable):
    """A table with one row per key, sorted within ``Buckets``. The last key column must be an integer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        least_bucket_rows: int = 2048,
    ):
        super().__init__(spark, path)
        self.key = key
        self._least_bucket_rows = least_bucket_rows

    def matching(self, keys_df: DataFrame, version: Version | None = None) -> DataFrame:
        """Look up rows by the keys in the materialized ``keys_df``, reading only the matching buckets or pages."""
        version = version or self.version()
        if not version.parts:
            return self.read(version)
        bucket_ids, count = keys_df.agg(
            F.collect_set(self._bucket(version)), F.count("*")
        ).first()
        return fetch_by_keys(
            self.read_partitions(bucket_ids, version), keys_df.select(self.key), count
        )

    def replace(self, rows: DataFrame, **properties: Any) -> None:
        rows = materialize(rows)
        self.lay_out(rows, rows.count(), **properties)

    def lay_out(
        self,
        rows: DataFrame,
        count: int,
        schema: StructType | None = None,
        **properties: Any,
    ) -> None:
        """Like ``replace``, for a known row count. ``schema`` defaults to the schema of ``rows``."""
        buckets = Buckets.for_rows(count, self._least_bucket_rows)
        parts = self.stage_partitions(rows, buckets.of(self.key), self.key)
        self.commit(
            parts, schema or rows.schema, buckets=buckets, row_count=count, **properties
        )

    def append(self, rows: DataFrame, **properties: Any) -> None:
        self.merge(rows, **properties)

    def merge(
        self, rows: DataFrame, newest_by: Sequence[str] = (), **properties: Any
    ) -> None:
        """Upsert rows, which must be unique by key. Only buckets with changed rows are rewritten.

        With ``newest_by``, a row replaces an existing row only if it sorts after it on those columns, so
        late-arriving and replayed rows are ignored.
        """
        latest, rows = self.latest(), materialize(rows)
        if latest and latest.parts:
            self.take(self.newer(rows, latest, newest_by), latest, **properties)
        else:
            self.lay_out(rows, rows.count(), latest and latest.schema, **properties)

    def newer(
        self,
        rows: DataFrame,
        base: Version,
        newest_by: Sequence[str],
        shown: Sequence[str] = (),
    ) -> DataFrame:
        """Merge phase 1: filter the materialized ``rows`` to the inserts and updates that would change ``base``.

        The ``replaced`` struct holds the existing row's key, ``newest_by`` and ``shown`` columns, or null for inserts.
        """
        existing_row = F.struct(*self.key, *newest_by, *shown).alias("replaced")
        upserts_df = rows.join(
            self.matching(rows, base).select(*self.key, existing_row), self.key, "left"
        )
        if newest_by:
            is_newer = F.struct(*newest_by) > F.struct(
                *(f"replaced.{name}" for name in newest_by)
            )
            upserts_df = upserts_df.filter(F.isnull("replaced") | is_newer)
        return materialize(upserts_df)

    def take(self, upserts_df: DataFrame, base: Version, **properties: Any) -> None:
        """Merge phase 2: apply the upserts from ``newer`` to ``base`` and commit the result.

        The table is rebucketed when it needs twice as many buckets, which rewrites each row a few times over all merges.
        """
        bucket_col = self._bucket(base)
        rows = upserts_df.select(base.schema.names)
        bucket_ids, count, update_count = upserts_df.agg(
            F.collect_set(bucket_col), F.count("*"), F.count("replaced")
        ).first()
        total_rows = (
            count - update_count + (base.properties["row_count"] if base.parts else 0)
        )

        def upsert(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(
                broadcast_if_small(rows.select(self.key), count), self.key, "left_anti"
            )
            return rows.unionByName(unchanged_df)

        if (
            Buckets.for_rows(total_rows, self._least_bucket_rows).count
            >= 2 * _get_buckets(base).count
        ):
            return self.lay_out(
                upsert(self.read(base)), total_rows, base.schema, **properties
            )
        staged_parts = (
            self.stage_partitions(
                upsert(self.read_partitions(bucket_ids, base)), bucket_col, self.key
            )
            if count
            else []
        )
        parts = self.parts_outside(bucket_ids, base) + staged_parts
        self.commit(
            parts,
            base.schema,
            buckets=_get_buckets(base),
            row_count=total_rows,
            **properties,
        )

    def _bucket(self, version: Version) -> Column:
        return _get_buckets(version).of(self.key)


def _get_buckets(version: Version) -> Buckets:
    return Buckets(*version.properties.get("buckets", ()))


def _parse_partition_number(part: str) -> int:
    return int(part.rpartition("=")[2])
