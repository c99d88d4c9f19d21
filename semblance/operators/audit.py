"""Consistency checks across images, PNG files and embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.functions.display import extract_split, parse_image_key
from semblance.functions.vectors import is_valid_vector
from semblance.layout import EMBEDDING_DIM, IMAGE_KEY, SPLITS


def split_counts(images: DataFrame, files: DataFrame) -> DataFrame:
    """Count the images (``row_count``) and files (``file_count``) in each split (``dataset``)."""
    combined = images.select("split", F.lit(False).alias("is_file")).union(
        files.select(extract_split("path"), F.lit(True))
    )
    per_split = [
        F.struct(
            F.lit(split).alias("dataset"),
            F.count_if((F.col("split") == split) & ~F.col("is_file")).alias(
                "row_count"
            ),
            F.count_if((F.col("split") == split) & F.col("is_file")).alias(
                "file_count"
            ),
        )
        for split in SPLITS
    ]
    return combined.agg(F.array(*per_split).alias("splits")).select(F.inline("splits"))


def vector_counts(vectors: DataFrame) -> DataFrame:
    """Return a single row with the ``row_count``, ``min_length`` and ``max_length`` of the vectors."""
    length = F.array_size("embedding")
    return vectors.agg(
        F.lit("vectors").alias("dataset"),
        F.count("*").alias("row_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def coverage_problems(
    images: DataFrame,
    files: DataFrame,
    vectors: DataFrame,
    dimension: int = EMBEDDING_DIM,
) -> DataFrame:
    """Report missing or orphaned files and missing, invalid or orphaned vectors.

    Returns one row per ``split``, ``image_id`` and ``problem``.
    """
    image_flags = images.select(*IMAGE_KEY, F.lit(True).alias("image"))
    file_flags = (
        files.withColumns(parse_image_key("path"))
        .select(*IMAGE_KEY, F.lit(True).alias("file"))
        .dropna()
    )
    vector_flags = vectors.select(
        F.lit("train").alias("split"),
        "image_id",
        is_valid_vector("embedding", dimension).alias("sound"),
    )
    coverage = (
        image_flags.unionByName(file_flags, allowMissingColumns=True)
        .unionByName(vector_flags, allowMissingColumns=True)
        .groupBy(IMAGE_KEY)
        .agg(*[F.max(name).alias(name) for name in ("image", "file", "sound")])
    )
    has_image, has_file, has_vector = (
        F.col(name).isNotNull() for name in ("image", "file", "sound")
    )
    problems = {
        "no_file": has_image & ~has_file,
        "no_vector": has_image & ~has_vector & (F.col("split") == "train"),
        "unsound_vector": has_image & ~F.col("sound"),
        "orphan_file": has_file & ~has_image,
        "orphan_vector": has_vector & ~has_image,
    }
    detected = F.array(
        *[F.when(condition, name) for name, condition in problems.items()]
    )
    return coverage.select(*IMAGE_KEY, F.explode(detected).alias("problem")).filter(
        "problem IS NOT NULL"
    )
