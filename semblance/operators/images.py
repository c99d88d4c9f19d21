"""Schema transformations for image tables."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.functions.pixels import reshape_image, scale_pixels
from semblance.layout import PIXELS_PER_IMAGE

_PIXEL_COLUMN = re.compile(r"pixel_\d+")


def pack_pixels(wide_df: DataFrame) -> DataFrame:
    """Replace ``pixel_0``, ``pixel_1``, ... with a single ``pixels`` array, and cast ``label`` to int.

    Spark's whole-stage codegen is limited to 100 columns, so all downstream code uses the array.
    """
    other_columns = [
        name for name in wide_df.columns if not _PIXEL_COLUMN.fullmatch(name)
    ]
    elements = ", ".join(
        f"pixel_{index}" for index in range(len(wide_df.columns) - len(other_columns))
    )
    other_exprs = [
        F.col(name).cast("int") if name == "label" else name for name in other_columns
    ]
    return wide_df.select(
        *other_exprs, F.expr(f"CAST(array({elements}) AS array<smallint>) AS pixels")
    )


def unpack_pixels(images: DataFrame, pixel_count: int = PIXELS_PER_IMAGE) -> DataFrame:
    """Invert ``pack_pixels``: expand ``pixels`` into one bigint column per pixel, and cast ``label`` to bigint."""
    other_exprs = [
        "bigint(label) AS label" if name == "label" else f"`{name}`"
        for name in images.drop("pixels").columns
    ]
    pixel_exprs = [
        f"bigint(pixels[{index}]) AS pixel_{index}" for index in range(pixel_count)
    ]
    return images.selectExpr(*other_exprs, *pixel_exprs)


def project_features(images: DataFrame) -> DataFrame:
    """Select ``split``, ``image_id``, ``label`` and ``image``, a nested array of floats scaled to [0, 1].

    Only train rows keep their id, since test rows are used for validation and are never looked up.
    """
    scaled = images.withColumn("scaled", scale_pixels("pixels"))
    train_id = F.when(F.col("split") == "train", F.col("image_id"))
    return scaled.select(
        "split",
        train_id.alias("image_id"),
        "label",
        reshape_image("scaled").alias("image"),
    )
