"""The vector table: one ``embedding`` per ``image_id``."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from semblance.layout import EMBEDDING_DIM
from semblance.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    get_latest_changes,
    diff_snapshots,
    with_null_change_order,
)
from semblance.operators.validation import validate_vectors
from semblance.scratch import materialize
from semblance.sources.partitioned import KeyedTable
from semblance.sources.tables import Version

logger = logging.getLogger(__name__)

# A deleted id is kept as a tombstone, so a late-arriving older change cannot restore it.
SCHEMA = StructType(
    [
        StructField("image_id", LongType(), nullable=False),
        StructField("embedding", ArrayType(FloatType()), nullable=False),
        StructField("deleted", BooleanType(), nullable=False),
        StructField("last_version", LongType()),
        StructField("last_step", IntegerType()),
    ]
)

_SCHEMA_RULES = ["null_id", "repeated_id", "null_vector"]
_MAX_REPORTED_VIOLATIONS = 5
_MIN_BUCKET_ROWS = 384


class InvalidVectorsError(ValueError):
    """Raised when rows fail validation. The table is left unchanged."""


class VectorTable:
    """A table of embeddings with atomic writes. A failed write leaves the previous rows readable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.storage = KeyedTable(spark, folder, ["image_id"], _MIN_BUCKET_ROWS)

    def create(self, dimension: int = EMBEDDING_DIM) -> None:
        """Create an empty table if it does not exist."""
        self.storage.create(SCHEMA, dimension=dimension, model_version=None)

    def read(self, version: Version | None = None) -> DataFrame:
        """Return the non-deleted rows: ``image_id``, ``embedding`` and the change feed's ``last_version``, if any."""
        return (
            self.storage.read(version)
            .filter("NOT deleted")
            .select("image_id", "embedding", "last_version")
        )

    def changes_between(self, old_version: Version, new_version: Version) -> DataFrame:
        """Compare two versions with ``diff_snapshots``, reading only the buckets rewritten between them."""
        old_rows = self.storage.rewritten(old_version, new_version)
        new_rows = self.storage.rewritten(new_version, old_version)
        return diff_snapshots(
            old_rows.filter("NOT deleted"), new_rows.filter("NOT deleted")
        )

    def replace(
        self,
        vectors: DataFrame,
        model_version: int | None = None,
        allow_unsound: bool = False,
    ) -> None:
        """Overwrite the table, or raise ``InvalidVectorsError`` if validation fails.

        The rows are materialized once and validated before they are written.
        With ``allow_unsound``, only keys and null vectors are checked, so an existing table can be imported as is.
        """
        rows = materialize(
            _to_storage_schema(with_null_change_order(vectors), F.lit(False))
        )
        length = F.array_size("embedding")
        self._validate(rows, allow_unsound)
        aggregations = (
            F.count("*").alias("vectors"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )
        stats = rows.agg(*aggregations).first()
        self.storage.lay_out(rows, stats.vectors, SCHEMA, model_version=model_version)
        logger.info("replaced %s: %s", self.storage.folder, stats.asDict())

    def put(self, vectors: DataFrame) -> None:
        """Upsert rows without change detection, or raise ``InvalidVectorsError`` if validation fails."""
        incoming = materialize(vectors)
        self._validate(incoming)
        self.storage.merge(
            _to_storage_schema(with_null_change_order(incoming), F.lit(False))
        )

    def upsert(self, vectors: DataFrame) -> DataFrame:
        """Like ``put``, but write only new or changed rows, and return each input ``image_id`` with its ``action``."""
        incoming = materialize(vectors)
        self._validate(incoming)
        existing = (
            self.storage.matching(incoming)
            .filter("NOT deleted")
            .selectExpr("image_id", "embedding AS stored")
        )
        is_unchanged = F.col("stored") == F.col("embedding")
        action = (
            F.when(F.isnull("stored"), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        diff_columns = {
            "action": action,
            "embedding": F.when(is_unchanged, None).otherwise(F.col("embedding")),
        }
        diff = materialize(
            incoming.join(existing, "image_id", "left")
            .withColumns(diff_columns)
            .drop("stored")
        )
        self.storage.merge(
            _to_storage_schema(
                with_null_change_order(diff.filter("action != 'unchanged'")),
                F.lit(False),
            )
        )
        return diff.select("image_id", "action")

    def apply_changes(self, change_feed: DataFrame) -> None:
        """Merge a change feed without validating its vectors. Stale and duplicate changes are ignored."""
        self.storage.merge(
            _to_storage_schema(get_latest_changes(change_feed), F.isnull("embedding")),
            CHANGE_ORDER_COLUMNS,
        )

    def _validate(self, rows: DataFrame, allow_unsound: bool = False) -> None:
        violations = validate_vectors(rows, self.storage.properties()["dimension"])
        if allow_unsound:
            violations = violations.filter(F.col("rule").isin(_SCHEMA_RULES))
        if examples := violations.orderBy("rule", "image_id").take(
            _MAX_REPORTED_VIOLATIONS
        ):
            raise InvalidVectorsError(
                ", ".join(f"{row.rule} at image_id {row.image_id}" for row in examples)
            )


def _to_storage_schema(rows: DataFrame, is_deleted: Column) -> DataFrame:
    embedding = F.when(is_deleted, F.array()).otherwise(F.col("embedding"))
    flagged = rows.withColumns({"deleted": is_deleted, "embedding": embedding})
    return flagged.select([F.col(field.name).cast(field.dataType) for field in SCHEMA])
