"""Column expressions for image paths and captions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from semblance.layout import SPLITS

_SPLIT = "|".join(SPLITS)
_IMAGE_FOLDER_PATTERN = rf"\Aimages/({_SPLIT})/"
_IMAGE_PATH_PATTERN = rf"{_IMAGE_FOLDER_PATTERN}(0|[1-9][0-9]{{0,17}})\.png\z"


def build_image_path(split: Column | str, image_id: Column | str) -> Column:
    """Build the path of an image's PNG file, relative to the image root directory."""
    return F.concat(F.lit("images/"), split, F.lit("/"), image_id, F.lit(".png"))


def parse_image_key(path: Column | str) -> dict[str, Column]:
    """Parse ``split`` and ``image_id`` from a ``build_image_path`` path. Both are null for any other path."""
    return {
        "split": _extract_group(path, _IMAGE_PATH_PATTERN, 1),
        "image_id": F.regexp_extract(path, _IMAGE_PATH_PATTERN, 2).try_cast("bigint"),
    }


def extract_split(path: Column | str) -> Column:
    """Extract the dataset split from a file's directory, ignoring the file name."""
    return _extract_group(path, _IMAGE_FOLDER_PATTERN, 1)


def rank_caption(rank: Column, image_id: Column | str) -> Column:
    """Build a two-line caption for a recommended image. Rank 0 is the query image."""
    heading = F.when(rank == 0, "Input").otherwise(F.concat(F.lit("Rec #"), rank))
    return F.concat(heading, F.lit("\nid="), image_id)


def distance_caption(image_id: Column | str, distance: Column | str) -> Column:
    """Build a one-line caption for a gallery match, such as ``id=17 d=0.250``."""
    return F.format_string("id=%d d=%.3f", image_id, distance)


def _extract_group(text: Column | str, pattern: str, index: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, index), F.lit(""))
