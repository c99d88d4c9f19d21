"""Deterministic hash-based randomness that depends only on row values, not on partitioning or task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_key(seed: int, *columns: Column | str) -> Column:
    """Return a seeded, uniformly distributed 64-bit hash for sorting rows in pseudorandom order."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *columns)


def bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a uniformly distributed bucket id from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")
