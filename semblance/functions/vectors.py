"""Column expressions for ``array<float>`` vectors. Sums are computed in double precision."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from semblance.layout import EMBEDDING_DIM

# Cosine distances below this threshold are treated as rounding error and set to 0.
COSINE_TOLERANCE = 1e-12


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is non-empty and has no null, NaN or infinite elements. Never returns null."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and an element is null.
    # Unlike forall, both checks support whole-stage code generation.
    below_infinity = F.array_max(vector) < math.inf
    has_negative_infinity = F.array_contains(vector, F.lit(-math.inf).cast("float"))
    return F.coalesce(below_infinity & ~has_negative_infinity, F.lit(False))


def is_valid_vector(vector: Column | str, dimension: int = EMBEDDING_DIM) -> Column:
    """Check that the vector has exactly ``dimension`` elements, all finite. Never returns null."""
    return F.array_size(vector).eqNullSafe(dimension) & is_finite(vector)


def is_zero(vector: Column | str) -> Column:
    """Check whether a valid vector is all zeros and therefore has no direction."""
    return (F.array_max(vector) == 0) & (F.array_min(vector) == 0)


def l2_norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(_sum_of_squares(vector))


def l2_normalize(vector: Column | str, norm: Column) -> Column:
    """Scale the vector to unit length, or return null for a zero vector. ``norm`` is its precomputed ``l2_norm``."""
    return F.when(norm > 0, F.transform(vector, lambda x: (x / norm).cast("float")))


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    return l2_norm(F.zip_with(left, right, lambda a, b: a.cast("double") - b))


def cosine_distance(left: Column | str, right: Column | str) -> Column:
    """Compute 1 minus the cosine similarity, clamped to [0, 2]. Returns null if either vector is all zeros."""
    dot = F.aggregate(
        F.zip_with(left, right, lambda a, b: a.cast("double") * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    distance = 1 - F.try_divide(
        dot, F.sqrt(_sum_of_squares(left) * _sum_of_squares(right))
    )
    return F.transform(
        F.array(distance),
        lambda d: F.when(d < COSINE_TOLERANCE, 0.0).when(d > 2, 2.0).otherwise(d),
    )[0]


def _sum_of_squares(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
