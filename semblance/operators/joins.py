"""Join helpers that choose a strategy from measured data sizes.

Spark's size estimates count an array as one element and cannot account for UDF output. Relying on
them would broadcast gigabytes of pixels, and shuffle the whole vector table to join a few ids.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semblance.scratch import materialize
from semblance.session import get_parallelism

BROADCAST_BYTES = 32 << 20
NARROW_ROW_BYTES = 32

# Keys with more rows than this are hot keys, and are salted into buckets of about this size.
ROWS_PER_SALT = 20_000

# Maximum number of keys to push down to a scan as an IN filter.
MAX_PUSHDOWN_KEYS = 256


def hint_sort_merge(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk."""
    return rows.hint("merge")


def can_broadcast(count: int, row_bytes: int = NARROW_ROW_BYTES) -> bool:
    """Return whether ``count`` rows fit within the broadcast threshold."""
    return count * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, count: int, row_bytes: int = NARROW_ROW_BYTES
) -> DataFrame:
    """Hint a broadcast join if ``count`` rows fit within the threshold, and a sort-merge join otherwise."""
    return (
        F.broadcast(rows) if can_broadcast(count, row_bytes) else hint_sort_merge(rows)
    )


def isin_filter(column: str, values: Iterable[int]) -> Column:
    """Build an IN predicate over a few integers for pushdown to the scan. Much faster to construct than ``isin``."""
    in_list = ", ".join(f"{value:d}" for value in values)
    return F.expr(f"{column} IN ({in_list})") if in_list else F.lit(False)


def fetch_by_keys(table: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Return the rows of ``table`` that match ``keys``, a materialized DataFrame of ``count`` rows.

    The last key column must be an integer. Small key sets are pushed down as a filter, which lets
    Parquet skip non-matching pages in files sorted by that column.
    """
    *other_columns, last_column = keys.columns
    if count <= MAX_PUSHDOWN_KEYS:
        table = table.filter(
            isin_filter(
                last_column,
                sorted({key for (key,) in keys.select(last_column).dropna().collect()}),
            )
        )
        if not other_columns:
            return table
    return table.join(
        broadcast_if_small(keys, count), keys.columns, "left_semi"
    ).select(table.columns)


def semi_join(
    table: DataFrame, keys: DataFrame, key: str, key_bytes: int = NARROW_ROW_BYTES
) -> DataFrame:
    """Return the rows of ``table`` whose key is in ``keys``. Small key sets are broadcast to avoid a table shuffle."""
    distinct_keys = materialize(keys.select(key).distinct())
    return table.join(
        broadcast_if_small(distinct_keys, distinct_keys.count(), key_bytes),
        key,
        "left_semi",
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    row_bytes: Column | int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Left-join ``rows``, whose join key may be heavily skewed or null, to a lookup table with unique keys.

    The table is broadcast if the sum of its ``row_bytes`` is within the threshold. Otherwise hot keys
    are salted, and the matching table row is replicated for each salt value.
    """
    columns = [*rows.columns, *table.drop(key).columns]
    if (table.agg(F.sum(F.lit(row_bytes))).collect()[0][0] or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, "left").select(columns)

    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    key_frequencies = materialize(rows.groupBy(key).count())
    is_hot = F.col("count") > ROWS_PER_SALT
    key_count, hot_key_count = key_frequencies.agg(
        F.count("*"), F.count_if(is_hot)
    ).collect()[0]
    if can_broadcast(key_count):
        table = table.join(F.broadcast(key_frequencies), key, "left_semi")
    salt_count = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT),
        F.lit(4 * get_parallelism(rows.sparkSession)),
    )
    hot_keys = broadcast_if_small(
        key_frequencies.filter(is_hot).select(
            F.col(key).alias("_hot"), salt_count.alias("_salts")
        ),
        hot_key_count,
    )
    rows, table = (
        side.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot")), "left")
        for side in (rows, table)
    )
    salted = rows.withColumn("_salt", F.expr("_row % nvl(_salts, 1)"))
    replicated = table.withColumn(
        "_salt", F.expr("explode(sequence(0, nvl(_salts, 1) - 1))")
    )
    return salted.join(hint_sort_merge(replicated), [key, "_salt"], "left").select(
        columns
    )
