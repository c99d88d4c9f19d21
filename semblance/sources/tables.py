"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory and is committed once a small numbered manifest lists that
directory, so a failed write leaves the old data readable and readers never see a partial write.
A read is a plain scan of the listed directories. A table supports one writer at a time. This
module never deletes data, so old versions stay readable.
"""

import json
import uuid
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from semblance.sources import filesystem


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data directories (``parts``), its schema and the properties set by its writers."""

    number: int
    parts: list[str]
    schema: StructType
    properties: dict[str, Any]


class Table:
    """A table that supports overwrite and append. Later versions inherit properties unless they override them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = path
        self._known = 0

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if the table does not exist."""
        step = 1
        while step:
            if filesystem.exists(self.spark, self._note(self._known + step)):
                self._known, step = self._known + step, step * 2
            else:
                step //= 2
        return self.version(self._known) if self._known else None

    def version(self, number: int | None = None) -> Version:
        """Load a version, by default the latest. Raises if it does not exist."""
        if number is not None:
            manifest = json.loads(filesystem.read_bytes(self.spark, self._note(number)))
            return Version(
                number,
                manifest["parts"],
                StructType.fromJson(manifest["schema"]),
                manifest["properties"],
            )
        if (latest := self.latest()) is None:
            raise FileNotFoundError(f"no table at {self.folder}")
        return latest

    def properties(self) -> dict[str, Any]:
        latest = self.latest()
        return latest.properties if latest else {}

    def create(self, schema: StructType, **properties: Any) -> None:
        """Create an empty table if it does not exist."""
        if self.latest() is None:
            self.commit([], schema, **properties)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the latest. Later writes do not affect the result."""
        version = version or self.version()
        return self.scan(version.parts, version.schema)

    def replace(self, rows: DataFrame, **properties: Any) -> None:
        self.commit(self.stage(rows), rows.schema, **properties)

    def append(self, rows: DataFrame, **properties: Any) -> None:
        """Append rows. An existing table keeps its schema; columns missing from ``rows`` are read as null."""
        latest = self.latest()
        parts, schema = (latest.parts, latest.schema) if latest else ([], rows.schema)
        self.commit(parts + self.stage(rows), schema, **properties)

    def stage(self, rows: DataFrame) -> list[str]:
        """Write rows without committing them. Returns the staged parts, to pass to ``scan`` or ``commit``."""
        dir_name = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{dir_name}")
        return [dir_name]

    def scan(self, parts: list[str], schema: StructType) -> DataFrame:
        if not parts:
            return self.spark.range(0).select(
                [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder}/{part}" for part in parts]
        )

    def commit(self, parts: list[str], schema: StructType, **properties: Any) -> None:
        """Commit ``parts`` as the table's next version."""
        latest = self.latest()
        number, inherited = (
            (latest.number + 1, latest.properties) if latest else (1, {})
        )
        manifest = json.dumps(
            asdict(Version(number, parts, schema, inherited | properties)),
            default=StructType.jsonValue,
        )
        temp_path = f"{self._note(number)}.{uuid.uuid4().hex}"
        filesystem.write_bytes(self.spark, temp_path, manifest.encode())
        filesystem.rename(self.spark, temp_path, self._note(number))

    def _note(self, number: int) -> str:
        return f"{self.folder}/versions/{number}.json"
