"""Vector table validation: ids must be unique and non-null, and vectors finite and of the expected length."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semblance.functions.vectors import is_finite, is_valid_vector
from semblance.layout import EMBEDDING_DIM
from semblance.operators.joins import lookup
from semblance.scratch import materialize


def validate_vectors(vectors: DataFrame, dimension: int = EMBEDDING_DIM) -> DataFrame:
    """Return one row per violated ``rule`` and ``image_id``, with the violation count in ``bad_rows``."""
    rules = _row_rules(dimension)
    flagged = vectors.select(
        "image_id", *[condition.alias(name) for name, condition in rules.items()]
    )
    duplicate_count = F.when(F.count("image_id") > 1, F.count("image_id")).alias(
        "repeated_id"
    )
    counts = flagged.groupBy("image_id").agg(
        duplicate_count, *[F.count_if(name).alias(name) for name in rules]
    )
    violations = counts.unpivot("image_id", None, "rule", "bad_rows").filter(
        F.col("bad_rows") > 0
    )
    return violations.select("rule", "image_id", "bad_rows")


def get_valid_vectors(staged: DataFrame, dimension: int = EMBEDDING_DIM) -> DataFrame:
    """Deduplicate valid vectors by id, dropping ids with conflicting vectors. Invalid rows never cause a conflict."""
    return _aggregate_valid_by_id(staged, dimension).filter("agreed").drop("agreed")


def get_rejected_vectors(
    staged: DataFrame, dimension: int = EMBEDDING_DIM
) -> DataFrame:
    """Return the invalid and conflicting rows that ``get_valid_vectors`` rejects, each with a ``reason``."""
    staged = staged.select("image_id", "embedding")
    is_valid = _is_valid(dimension)
    first_violation = F.coalesce(
        *[F.when(condition, name) for name, condition in _row_rules(dimension).items()]
    )
    conflicting_ids = materialize(
        _aggregate_valid_by_id(staged, dimension).filter("NOT agreed").drop("embedding")
    )
    conflicting_rows = (
        lookup(staged.filter(is_valid), conflicting_ids, "image_id")
        .filter("NOT agreed")
        .drop("agreed")
    )
    invalid_rows = staged.filter(~is_valid).withColumn("reason", first_violation)
    return invalid_rows.union(
        conflicting_rows.withColumn("reason", F.lit("conflicting_vectors"))
    )


def _is_valid(dimension: int) -> Column:
    return F.col("image_id").isNotNull() & is_valid_vector("embedding", dimension)


def _aggregate_valid_by_id(staged: DataFrame, dimension: int) -> DataFrame:
    valid_rows = staged.filter(_is_valid(dimension))
    all_equal = F.min("embedding") == F.max("embedding")
    return valid_rows.groupBy("image_id").agg(
        F.min("embedding").alias("embedding"), all_equal.alias("agreed")
    )


def _row_rules(dimension: int) -> dict[str, Column]:
    vector = F.col("embedding")
    is_non_finite = ~is_finite(vector)
    return {
        "null_id": F.col("image_id").isNull(),
        "null_vector": vector.isNull(),
        "wrong_length": F.array_size(vector) != dimension,
        "null_element": is_non_finite
        & F.exists(vector, lambda element: element.isNull()),
        "not_finite": is_non_finite
        & ((F.array_max(vector) >= math.inf) | (F.array_min(vector) == -math.inf)),
    }
