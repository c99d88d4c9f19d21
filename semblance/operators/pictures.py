"""Read and write the image folder, which has one PNG file per image at ``images/<split>/<image_id>.png``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.functions.display import parse_image_key, build_image_path, rank_caption
from semblance.layout import NUM_RECOMMENDATIONS, PIXELS_PER_IMAGE
from semblance.operators.joins import lookup
from semblance.scratch import materialize
from semblance.sources.files import file_content, write_files
from semblance.sources.png import decode_png, encode_png


def export_png(images: DataFrame, folder: str) -> None:
    """Write each image's ``pixels`` to the PNG file for its ``split`` and ``image_id``."""
    files = images.select(
        build_image_path("split", "image_id").alias("path"),
        encode_png("pixels").alias("content"),
    )
    write_files(files, folder)


def load_png(images: DataFrame, folder: str) -> DataFrame:
    """Add each image's ``path``, file content (``png``) and decoded ``pixels``, without listing any directory."""
    with_path = images.withColumn("path", build_image_path("split", "image_id"))
    with_content = with_path.withColumn(
        "png", file_content(images.sparkSession, folder, "path")
    )
    return with_content.withColumn("pixels", decode_png("png"))


def read_png(files: DataFrame) -> DataFrame:
    """Decode each file into ``path``, ``split``, ``image_id``, ``status`` and ``pixels`` (null unless ``ok``)."""
    with_key = files.withColumns(parse_image_key("path"))
    decoded = with_key.withColumn(
        "pixels", decode_png(F.when(F.col("split").isNotNull(), F.col("content")))
    )
    status = (
        F.when(F.isnull("split"), "bad_name")
        .when(F.isnull("pixels"), "unreadable")
        .otherwise("ok")
    )
    return decoded.select("path", "split", "image_id", status.alias("status"), "pixels")


def repair_png(images: DataFrame, folder: str) -> DataFrame:
    """Write only the files that are missing or unreadable, and return the ``action`` taken for each image."""
    loaded = load_png(images.withColumnRenamed("pixels", "original"), folder)
    action = (
        F.when(F.isnull("png"), "added")
        .when(F.isnull("pixels"), "replaced")
        .otherwise("kept")
    )
    repair_pixels = F.when(F.isnull("pixels"), F.col("original"))
    # Materialize the plan before writing, or a retried task would report files it already repaired as kept.
    repair_plan = materialize(
        loaded.select(
            "split", "image_id", action.alias("action"), repair_pixels.alias("pixels")
        )
    )
    export_png(repair_plan.filter(F.col("action") != "kept"), folder)
    return repair_plan.drop("pixels")


def format_results(results: DataFrame, id_column: str, files: DataFrame) -> DataFrame:
    """Add ``path``, ``caption`` and ``png`` (looked up in ``files``) for the train image in ``id_column``."""
    path = build_image_path(F.lit("train"), id_column)
    caption = rank_caption(F.col("rank"), id_column)
    captioned = results.withColumns({"path": path, "caption": caption})
    train_files = files.filter(F.col("path").startswith("images/train/")).selectExpr(
        "path", "content AS png"
    )
    return lookup(captioned, train_files, "path", F.length("path") + F.length("png"))


def picture_strips(
    neighbor_lists: DataFrame, images: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Render each ``image_id`` and its ``k`` ``neighbors`` side by side in one ``png``. Missing images are black."""
    tile_ids = F.array(
        "image_id", *[F.get("neighbors.neighbor_id", index) for index in range(k)]
    )
    tiles = neighbor_lists.select(
        "image_id", F.posexplode(tile_ids).alias("place", "shown_id")
    )
    with_pixels = lookup(
        tiles,
        images.selectExpr("image_id AS shown_id", "pixels"),
        "shown_id",
        2 * PIXELS_PER_IMAGE,
    )
    pixels = F.coalesce(
        "pixels", F.array_repeat(F.lit(0).cast("smallint"), PIXELS_PER_IMAGE)
    ).alias("pixels")
    strips = with_pixels.groupBy("image_id").agg(
        F.sort_array(F.collect_list(F.struct("place", pixels))).alias("places")
    )
    return strips.select(
        "image_id", encode_png(F.flatten("places.pixels"), abreast=k + 1).alias("png")
    )
