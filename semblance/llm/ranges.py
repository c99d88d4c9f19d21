"""Deterministic range partitioning that, unlike ``repartitionByRange``, does not depend on the input's physical layout.

The bounds are stored in a table, and rows are assigned to ranges in two stages. First, as many evenly spaced bounds as
fit in a broadcast determine a coarse range. The remaining bounds are then sorted together with that coarse range's
rows, using as many tasks as it has ranges.
"""

import math
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from semblance.broadcasts import share
from semblance.functions.hashing import bucket
from semblance.operators.ranking import number_rows
from semblance.steps import IntermediateTables

_SAMPLES_PER_RANGE = 16
_BROADCAST_BYTES, _BOUND_OVERHEAD = 8 << 20, 160


def compute_range_bounds(keys: DataFrame, count: int, n_ranges: int) -> DataFrame:
    """Return bounds that split ``count`` distinct ``keys`` into about ``n_ranges`` ranges, with the ``range`` each starts."""
    stride = max(1, math.ceil(count / (max(n_ranges, 1) * _SAMPLES_PER_RANGE)))
    sample = keys.withColumn(
        "draw", F.pmod(F.xxhash64(*keys.columns), F.lit(stride))
    ).filter("draw = 0")
    numbered = number_rows(sample, ["draw"], keys.columns)
    bounds = numbered.filter(f"position > 0 AND position % {_SAMPLES_PER_RANGE} = 0")
    return bounds.select(
        *keys.columns, F.expr(f"int(position div {_SAMPLES_PER_RANGE})").alias("range")
    )


def partition_by_range(
    rows: DataFrame, bounds: DataFrame, steps: IntermediateTables
) -> DataFrame:
    """Assign each row a ``range`` using bounds from ``compute_range_bounds``, with one partition per range."""
    key = bounds.drop("range").columns
    bounds = steps.save(bounds)
    n_bounds, max_key_bytes = bounds.agg(
        F.count("*"), F.max(F.octet_length(F.to_json(F.struct(key))))
    ).first()
    stride = n_bounds * ((max_key_bytes or 0) + _BOUND_OVERHEAD) // _BROADCAST_BYTES + 1
    coarse_bounds = share(
        rows.sparkSession,
        sorted(
            map(tuple, bounds.filter(f"range % {stride} = 0").select(key).collect())
        ),
    )

    @F.arrow_udf("int")
    def find_coarse_range(*columns: pa.Array) -> pa.Array:
        row_keys = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [
                stride * bisect_right(coarse_bounds.value, row_key)
                for row_key in row_keys
            ],
            pa.int32(),
        )

    assigned = rows.withColumn("range", find_coarse_range(*key))
    return (
        _refine_ranges(assigned, bounds, key, stride) if stride > 1 else assigned
    ).repartitionById(n_bounds + 1, "range")


def _refine_ranges(
    rows: DataFrame, bounds: DataFrame, key: list[str], stride: int
) -> DataFrame:
    """Replace each row's coarse range (a multiple of ``stride``) with that of the greatest bound at or below its key."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(stride - 1))).alias("salt")
    salted_bounds = bounds.select(
        *key,
        F.expr(f"range - range % {stride} AS range"),
        F.col("range").alias("opens"),
        salts,
    )
    combined = rows.withColumn("salt", bucket(stride, F.lit("salt"), *key)).unionByName(
        salted_bounds, allowMissingColumns=True
    )
    exact_range = F.max("opens").over(Window.partitionBy("range", "salt").orderBy(key))
    return (
        combined.withColumn("range", F.coalesce(exact_range, "range"))
        .filter("opens IS NULL")
        .select(rows.columns)
    )
