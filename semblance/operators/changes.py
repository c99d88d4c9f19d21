"""Change data capture (CDC) for the vector table: derive change feeds, apply them and reconstruct history.

A feed has ``image_id``, ``embedding``, ``change_type``, ``commit_version`` and ``committed_at``. It
may contain late-arriving or duplicate rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semblance.functions.vectors import cosine_distance, euclidean_distance, is_zero
from semblance.operators.ranking import first_per_group

# Order of changes within a commit. update_preimage is omitted because it only records the old vector.
_COMMIT_ORDER = ["delete", "insert", "update_postimage"]

# When an id has multiple changes, the one that sorts last on these columns takes precedence.
CHANGE_ORDER_COLUMNS = ["last_version", "last_step"]


def get_latest_changes(
    feed: DataFrame, group_by: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change per id, including ``CHANGE_ORDER_COLUMNS``. Deletes have a null ``embedding``.

    ``group_by`` lists additional grouping columns. Columns in ``carry`` are passed through unchanged.
    """
    change_type = F.col("change_type")
    changes = feed.filter(change_type.isin(_COMMIT_ORDER)).select(
        "image_id",
        *group_by,
        *carry,
        F.when(change_type != "delete", F.col("embedding")).alias("embedding"),
        F.col("commit_version").cast("bigint").alias("last_version"),
        F.array_position(F.lit(_COMMIT_ORDER), change_type)
        .cast("int")
        .alias("last_step"),
    )
    return first_per_group(
        changes,
        ["image_id", *group_by],
        [F.desc(column) for column in CHANGE_ORDER_COLUMNS],
    )


def with_null_change_order(vectors: DataFrame) -> DataFrame:
    """Add null ``CHANGE_ORDER_COLUMNS`` to unchanged rows so that they sort before any change."""
    return vectors.withColumns(
        {
            "last_version": F.lit(None).cast("bigint"),
            "last_step": F.lit(None).cast("int"),
        }
    )


def get_changed_ids(feed: DataFrame) -> DataFrame:
    """Return the distinct ids that the feed inserts, updates or deletes."""
    return (
        feed.filter(F.col("change_type").isin(_COMMIT_ORDER))
        .select("image_id")
        .distinct()
    )


def apply_changes(vectors: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the feed's upserts and deletes, returning ``image_id`` and ``embedding``. Vectors are not validated."""
    unchanged = vectors.join(get_changed_ids(feed), "image_id", "left_anti")
    upserts = get_latest_changes(feed).filter(F.col("embedding").isNotNull())
    return unchanged.select("image_id", "embedding").union(
        upserts.select("image_id", "embedding")
    )


def restore_as_of(
    vectors: DataFrame, feed: DataFrame, timestamp: datetime
) -> DataFrame:
    """Return the snapshot just before a UTC timestamp. ``changed_later`` flags ids changed at or after it."""
    is_earlier = F.col("committed_at") < F.lit(timestamp.isoformat()).cast(
        "timestamp_ntz"
    )
    changed_later = (
        feed.filter(~is_earlier)
        .select("image_id", F.lit(True).alias("changed_later"))
        .distinct()
    )
    return (
        apply_changes(vectors, feed.filter(is_earlier))
        .join(changed_later, "image_id", "left")
        .fillna(False)
    )


def daily_history(vectors: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the vectors, as seen by a replica synced every midnight.

    ``valid_from`` is inclusive and ``valid_until`` is exclusive. A null date means that end is unbounded.
    """
    daily_changes = get_latest_changes(
        feed.withColumn("valid_from", F.date_add(F.to_date("committed_at"), 1)),
        ["valid_from"],
    )
    versions = with_null_change_order(
        vectors.select("image_id", "embedding")
    ).unionByName(daily_changes, allowMissingColumns=True)
    window = Window.partitionBy("image_id").orderBy("valid_from")
    change_order = F.struct(*CHANGE_ORDER_COLUMNS)
    effective = versions.withColumn(
        "stands", change_order == F.max(change_order).over(window)
    ).filter("stands")
    valid_until = F.lead("valid_from").over(window).alias("valid_until")
    return effective.select("image_id", "embedding", "valid_from", valid_until).filter(
        F.col("embedding").isNotNull()
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two snapshots keyed by id, returning ``image_id``, ``change_type`` and ``embedding`` for each change."""
    before, after = F.col("before"), F.col("after")
    changes = (
        F.when(before.isNull(), F.array(_change_struct("insert", after)))
        .when(after.isNull(), F.array(_change_struct("delete", before)))
        .when(
            before != after,
            F.array(
                _change_struct("update_preimage", before),
                _change_struct("update_postimage", after),
            ),
        )
    )
    return _join_snapshots(old, new, "full").select("image_id", F.inline(changes))


def embedding_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the Euclidean and cosine distance between the old and new vector of each id in both snapshots."""
    # Most vectors are unchanged, and an equality check is much cheaper than computing a distance.
    is_unchanged = (F.col("before") == F.col("after")) & ~is_zero("before")
    return _join_snapshots(old, new, "inner").select(
        "image_id",
        F.when(is_unchanged, 0.0)
        .otherwise(euclidean_distance("before", "after"))
        .alias("euclidean_distance"),
        F.when(is_unchanged, 0.0)
        .otherwise(cosine_distance("before", "after"))
        .alias("cosine_distance"),
    )


def _join_snapshots(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    before = old.select("image_id", F.col("embedding").alias("before"))
    return before.join(
        new.select("image_id", F.col("embedding").alias("after")), "image_id", how
    )


def _change_struct(change_type: str, vector: Column) -> Column:
    return F.struct(F.lit(change_type).alias("change_type"), vector.alias("embedding"))
