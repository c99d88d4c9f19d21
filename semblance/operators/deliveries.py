"""Validate and load deliveries: manifest entries that each pair an IDX image file with an IDX label file.

An entry has ``entry_id`` (higher is more recent), ``image_file``, ``label_file``, ``split``, ``first_id``
(the id of its first record) and ``row_count`` (the number of leading records to load).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.functions.hashing import bucket
from semblance.functions.pixels import unsigned_bytes
from semblance.layout import IMAGE_KEY, IMAGE_SIZE
from semblance.operators.joins import (
    broadcast_if_small,
    lookup,
    semi_join,
    hint_sort_merge,
)
from semblance.operators.ranking import first_per_group
from semblance.scratch import materialize
from semblance.session import get_parallelism
from semblance.sources.idx import BLOCK_RECORDS, inspect_idx, read_idx_blocks

# Number of manifest entries served by each replica of a file's blocks.
_ENTRIES_PER_COPY = 64

# Estimated size of a row containing a path and one or two counts.
_PATH_BYTES = 256


def validate_deliveries(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``status`` (``ok`` or the first failed check), ``image_records`` and ``label_records`` to each entry."""
    headers = inspect_idx(
        _repartition_listing(
            semi_join(files, get_referenced_paths(manifest), "path", _PATH_BYTES)
        )
    )
    is_valid_image_file = (
        (F.col("kind") == "image")
        & (F.col("height") == IMAGE_SIZE)
        & (F.col("width") == IMAGE_SIZE)
    )
    counts = F.struct(
        F.when(is_valid_image_file, F.col("record_count")).alias("pictures"),
        F.when(F.col("kind") == "label", F.col("record_count")).alias("labels"),
    )
    record_counts = materialize(headers.select("path", counts.alias("counts")))
    entries = lookup(
        manifest,
        record_counts.toDF("image_file", "in_images"),
        "image_file",
        _PATH_BYTES,
    )
    entries = lookup(
        entries,
        record_counts.toDF("label_file", "in_labels"),
        "label_file",
        _PATH_BYTES,
    )
    image_count = F.col("in_images.pictures")
    label_count = F.col("in_labels.labels")
    status = (
        F.when(F.isnull("in_images") | F.isnull("in_labels"), "missing_file")
        .when(image_count.isNull(), "bad_images")
        .when(label_count.isNull(), "bad_labels")
        .when(image_count != label_count, "unequal_counts")
        .when(~F.col("row_count").between(0, image_count), "bad_row_count")
        .otherwise("ok")
    )
    result_columns = [
        status.alias("status"),
        image_count.alias("image_records"),
        label_count.alias("label_records"),
    ]
    return entries.select(*manifest.columns, *result_columns)


def load_deliveries(validated: DataFrame, files: DataFrame) -> DataFrame:
    """Load ``split``, ``image_id``, ``entry_id``, ``label`` and ``pixels`` from entries whose status is ``ok``.

    Redelivered images are deduplicated by keeping the highest ``entry_id``. ``validated`` is read
    more than once.
    """
    blocks = attach_labels(validated.filter("status = 'ok' AND row_count > 0"), files)
    records = blocks.select(
        "split",
        "entry_id",
        "first_id",
        "row_count",
        "first_index",
        F.posexplode_outer("records"),
    )
    index = F.col("first_index") + F.col("pos")
    images = records.filter(index < F.col("row_count")).select(
        "split",
        F.try_add("first_id", index).alias("image_id"),
        "entry_id",
        F.conv(F.hex("col.labels"), 16, 10).cast("int").alias("label"),
        F.col("col.pictures").alias("pixels"),
    )
    latest = first_per_group(
        images.filter("image_id IS NOT NULL"), IMAGE_KEY, [F.desc("entry_id")]
    )
    return latest.withColumn("pixels", unsigned_bytes("pixels"))


def attach_labels(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per validated entry and block, with images and labels zipped by position into ``records``."""
    replica_count = F.ceil(F.count("*") / _ENTRIES_PER_COPY).alias("copies")
    replication = materialize(
        get_referenced_paths(entries).groupBy("path").agg(replica_count)
    )
    file_count, hot_file_count = replication.selectExpr(
        "count(*)", "count_if(copies > 1)"
    ).collect()[0]
    referenced_files = files.join(
        broadcast_if_small(replication, file_count, _PATH_BYTES), "path"
    )
    decoded = read_idx_blocks(_repartition_listing(referenced_files))

    # Salt the join key to avoid skew when many entries reference the same file.
    replicated = decoded.selectExpr(
        "path", "first_index", "explode(sequence(0, copies - 1)) AS salt", "records"
    )
    hot_files = broadcast_if_small(
        replication.filter("copies > 1"), hot_file_count, _PATH_BYTES
    )
    salt = bucket(F.coalesce("copies", F.lit(1)), "entry_id")
    blocks = entries.withColumn(
        "first_index", F.expr(f"explode(sequence(0, row_count - 1, {BLOCK_RECORDS}))")
    )
    for file_column, records_column in (
        ("label_file", "labels"),
        ("image_file", "pictures"),
    ):
        join_keys = [file_column, "first_index", "salt"]
        salted = blocks.join(
            hot_files.toDF(file_column, "copies"), file_column, "left"
        ).withColumn("salt", salt)
        blocks = salted.join(
            hint_sort_merge(replicated.toDF(*join_keys, records_column)), join_keys
        ).drop("salt", "copies")
    return blocks.withColumn("records", F.arrays_zip("pictures", "labels")).drop(
        "pictures", "labels"
    )


def get_referenced_paths(entries: DataFrame) -> DataFrame:
    """Return a ``path`` row for both the image file and the label file of each entry."""
    return entries.select(F.explode(F.array("image_file", "label_file")).alias("path"))


def _repartition_listing(files: DataFrame) -> DataFrame:
    """Repartition a file listing, which is small but expensive to process. Rows with ``content`` are not shuffled."""
    return (
        files
        if "content" in files.columns
        else files.repartition(get_parallelism(files.sparkSession))
    )
