"""Write web archives (WARC 1.1, ISO 28500) as deterministic shards and read them with digest verification.

Pages are range-partitioned and sorted by URL. Each range is written by one task, with one gzip member per record, and
rolls over to a new file at a compressed size limit. Files are renamed to their final path only when complete, and the
archive is visible only after its manifest is committed. Output is byte-identical on any cluster, so task retries are
idempotent.
"""

import gzip
import math
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1, sha256
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from semblance.llm.buffers import split_batches_by_bytes
from semblance.llm.corpus import join_aggregate, deduplicate_by_id
from semblance.llm.ranges import partition_by_range, compute_range_bounds
from semblance.session import ship_package, get_parallelism
from semblance.sources import filesystem
from semblance.sources.files import Folder
from semblance.steps import IntermediateTables

MANIFEST = "manifest"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_GZIP = 16 + zlib.MAX_WBITS

_MANIFEST_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "path": pa.string(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    collection: str = "pages",
    captured_at: datetime = _EPOCH,
    max_file_bytes: int = 10**9,
    shard_bytes: int = 16 << 20,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a folder with no existing archive, and return the manifest.

    The payload is the UTF-8 encoded HTML. Null HTML becomes an empty payload, and a null URL becomes ``about:blank``.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest id is written as a response record
    and the rest as revisit records that refer to it. A file exceeds ``max_file_bytes`` only when it holds a single
    oversized record. There is one shard per roughly ``shard_bytes`` of payload. Pages with the same URL are ordered by
    id. Empty input produces an empty manifest. Ids are handled by ``deduplicate_by_id``; other columns are ignored.
    """
    spark = pages.sparkSession
    location = filesystem.qualify(pages.sparkSession, folder)
    if filesystem.exists(spark, f"{location}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an archive")
    pages = deduplicate_by_id(pages, "page_id").selectExpr(
        "page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    writer = _ShardWriter(
        location, quote(collection, safe=""), captured_at, max_file_bytes
    )

    with IntermediateTables(spark, "archive") as intermediates:
        digests = pages.selectExpr(
            "url",
            "page_id",
            "length(payload) AS size",
            "unhex(sha2(payload, 256)) AS digest",
        )
        digests = intermediates.save(digests)
        num_pages, total_bytes = digests.agg(F.count("*"), F.sum("size")).first()
        bounds = compute_range_bounds(
            digests.select("url", "page_id"),
            num_pages,
            math.ceil((total_bytes or 0) / shard_bytes),
        )

        # Union the revisit markers with the pages and let the sort pair them, to avoid shuffling the payloads twice.
        eligible_digests = digests.where(F.col("size") >= min_revisit_bytes)
        canonical_ids = eligible_digests.groupBy("digest").agg(
            F.min("page_id").alias("first")
        )
        revisit_markers = (
            join_aggregate(digests, canonical_ids, "digest", intermediates)
            .where("first < page_id")
            .select("url", "page_id", "first")
        )
        rows = partition_by_range(
            pages.unionByName(revisit_markers, allowMissingColumns=True),
            bounds,
            intermediates,
        )
        rows = rows.sortWithinPartitions(
            "range", "url", "page_id", F.col("first").asc_nulls_last()
        )

        staging_path = f"{location}/_{MANIFEST}-{uuid.uuid4().hex}"
        rows.mapInArrow(
            writer.write, from_arrow_schema(_MANIFEST_SCHEMA)
        ).write.parquet(staging_path)
        filesystem.rename(spark, staging_path, f"{location}/{MANIFEST}")
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``records``, ``bytes`` and ``sha256`` of each file in a committed archive."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/{MANIFEST}"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read page records from the files in the manifest, failing if a file does not match its manifest entry.

    Each record has ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (base32
    SHA-1), ``payload`` (null for revisits) and the ``path`` of its source file.
    """
    ship_package(spark)
    location = filesystem.qualify(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            buffer, buffered_bytes, num_records = [], 0, 0
            with Folder(location).open(entry["path"]) as stream, gzip.open(
                reader := _HashingReader(stream)
            ) as decompressed:
                for num_records, record in enumerate(
                    _read_page_records(decompressed), 1
                ):
                    buffer.append(record | {"path": entry["path"]})
                    if (
                        buffered_bytes := buffered_bytes + record["payload_bytes"] + 512
                    ) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
            if (num_records, reader.size, reader.digest.hexdigest()) != (
                entry["records"],
                entry["bytes"],
                entry["sha256"],
            ):
                raise ValueError(
                    f"{entry['path']} is damaged: its records, size or digest are not the manifest's"
                )
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    return (
        read_manifest(spark, location)
        .repartition(get_parallelism(spark))
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


class _HashingReader:
    """Stream wrapper that tracks the size and SHA-256 digest of the data read."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.size = 0
        self.digest = sha256()

    def read(self, num_bytes: int) -> bytes:
        content = self._stream.read(num_bytes)
        self.size += len(content)
        self.digest.update(content)
        return content


class _ShardWriter:
    """Writes sorted shards to WARC files on the executors."""

    def __init__(
        self, location: str, collection: str, captured_at: datetime, max_file_bytes: int
    ):
        self._location = location
        self._collection = collection
        self._max_file_bytes = max_file_bytes
        self._date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write the shards in a partition and yield the manifest entries for their files."""
        rows = (
            row
            for batch in split_batches_by_bytes(batches, "payload", _BATCH_BYTES)
            for row in batch.to_pylist()
        )
        for shard_id, shard_rows in groupby(rows, itemgetter("range")):
            yield pa.RecordBatch.from_pylist(
                [*self._write_files(shard_id, self._members(shard_rows))],
                _MANIFEST_SCHEMA,
            )

    def _write_files(self, shard_id: int, members: Iterator[bytes]) -> Iterator[dict]:
        folder = Folder(self._location)
        file_index = 0
        member = next(members, None)
        while member is not None:
            path = f"{self._collection}-{shard_id:08d}-{file_index:05d}.warc.gz"
            staging_path = f"_{uuid.uuid4().hex}.open"
            fields = {"WARC-Filename": path, "Content-Type": "application/warc-fields"}
            warcinfo = self._member(
                "warcinfo", path, fields, b"format: WARC File Format 1.1\r\n"
            )
            num_records = 0
            file_bytes = len(warcinfo)
            digest = sha256(warcinfo)
            with folder.create(staging_path) as stream:
                stream.write(warcinfo)
                while member is not None and (
                    not num_records or file_bytes + len(member) <= self._max_file_bytes
                ):
                    stream.write(member)
                    digest.update(member)
                    num_records, file_bytes, member = (
                        num_records + 1,
                        file_bytes + len(member),
                        next(members, None),
                    )
            folder.rename(staging_path, path)
            yield {
                "path": path,
                "records": num_records,
                "bytes": file_bytes,
                "sha256": digest.hexdigest(),
            }
            file_index += 1

    def _members(self, rows: Iterator[dict]) -> Iterator[bytes]:
        """Yield one gzipped WARC record per page. A row with a non-null ``first`` marks the next row as a revisit."""
        for row in rows:
            canonical_id = row["first"]
            page = row if canonical_id is None else next(rows)
            payload = page["payload"]
            http_header = _HTTP_HEAD % len(payload)
            fields = {
                "WARC-Target-URI": quote(page["url"], safe=_URI_PUNCTUATION),
                "WARC-Payload-Digest": _digest(payload),
                "Content-Type": "application/http; msgtype=response",
            }
            if canonical_id is None:
                yield self._member(
                    "response", page["page_id"], fields, http_header + payload
                )
            else:
                fields |= {
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": self._record_id(canonical_id),
                }
                yield self._member("revisit", page["page_id"], fields, http_header)

    def _member(
        self,
        record_type: str,
        local_id: int | str,
        fields: dict[str, str],
        block: bytes,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(local_id),
            "WARC-Date": self._date,
        } | fields
        fields |= {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
        header = "".join(
            [
                "WARC/1.1\r\n",
                *(f"{key}: {value}\r\n" for key, value in fields.items()),
                "\r\n",
            ]
        )
        return zlib.compress(header.encode() + block + b"\r\n\r\n", wbits=_GZIP)

    def _record_id(self, local_id: int | str) -> str:
        return f"<urn:x-archive:{self._collection}:{local_id}>"


def _read_page_records(stream: BinaryIO) -> Iterator[dict]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("not the start of a record")
        fields = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields["content-length"]))
        if (
            stream.read(4) != b"\r\n\r\n"
            or _digest(block) != fields["warc-block-digest"]
        ):
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        if (record_type := fields["warc-type"]) in ("response", "revisit"):
            http_header, _, payload = block.partition(b"\r\n\r\n")
            if (
                record_type == "response"
                and _digest(payload) != fields["warc-payload-digest"]
            ):
                raise ValueError(
                    f"the payload of record {fields['warc-record-id']} is damaged"
                )
            yield {
                "page_id": _parse_page_id(fields["warc-record-id"]),
                "url": fields["warc-target-uri"],
                "record_type": record_type,
                "refers_to": (
                    _parse_page_id(fields["warc-refers-to"])
                    if record_type == "revisit"
                    else None
                ),
                "payload_bytes": int(
                    _parse_headers(http_header.split(b"\r\n")[1:])["content-length"]
                ),
                "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                "payload": payload if record_type == "response" else None,
            }


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    return {
        key.lower(): value.strip()
        for key, _, value in (line.decode().partition(":") for line in lines)
    }


def _parse_page_id(record_id: str) -> int:
    return int(record_id.rpartition(":")[2].removesuffix(">"))


def _digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()
