"""Jobs that load, convert, export and validate the catalogue's images."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from semblance import workflow
from semblance.layout import IMAGE_KEY
from semblance.operators import audit, deliveries, images, pictures
from semblance.sources.dataset import Dataset, union_splits
from semblance.sources.files import list_files, read_files
from semblance.sources.idx import read_idx
from semblance.store.workspace import Workspace


def read_idx_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record of every valid IDX file in the landing directory, and report corrupt files."""
    workspace = Workspace.scratch(spark, "idx-records")
    decoded = read_idx(
        list_files(
            spark,
            Dataset(spark, data_dir).unpack("idx_files", workspace.path("landing")),
        )
    )
    workspace.report("damaged_files", decoded.damaged)
    return decoded.records


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each manifest entry's images can be paired with its labels, and report the reason if not."""
    data = Dataset(spark, data_dir)
    validated = deliveries.validate_deliveries(
        data.table("idx_manifest"), data.table("idx_files")
    )
    return validated.select(
        "entry_id", "split", "status", "image_records", "label_records"
    )


def prepare_image_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw IDX files to pixel tables and PNG files, and return the images read back from the tables."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark, "prepare")
    workflow.prepare_images(
        workspace,
        data.table("idx_manifest"),
        data.unpack("idx_files", workspace.path("landing")),
    )
    return union_splits(partial(workflow.read_prepared_images, workspace))


def overwrite_pixel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a named table of wide-format test images with packed train images, and read it back by name."""
    data = Dataset(spark, data_dir)
    namespace = Workspace.scratch(spark, "overwrite").namespace
    namespace.overwrite_table("pixels", data.table("test_pixels"))
    namespace.overwrite_table("pixels", data.images("train"))
    return namespace.scan_table("pixels")


def pack_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both splits with one pixel array per image. ``operators.images.unpack_pixels`` is the inverse."""
    return Dataset(spark, data_dir).images()


def prepare_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image as a 2D float array scaled to [0, 1], with its label and, for train images, its id."""
    return images.project_features(Dataset(spark, data_dir).images(spread=True))


def export_png_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every image as a PNG file, and return each file with the pixels read back from it."""
    data = Dataset(spark, data_dir)
    png_dir = Workspace.scratch(spark, "export").pictures
    pictures.export_png(data.images(spread=True), png_dir)
    return pictures.load_png(data.labels(spread=True).select(IMAGE_KEY), png_dir)


def read_png_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the PNG directory, flagging files that are misnamed or unreadable."""
    png_dir = Dataset(spark, data_dir).unpack(
        "png_files", Workspace.scratch(spark, "pictures").pictures
    )
    return pictures.read_png(read_files(spark, png_dir))


def repair_png_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the PNG directory, and return the action taken for each image and the pixels now in its file."""
    data = Dataset(spark, data_dir)
    png_dir = data.unpack("png_files", Workspace.scratch(spark, "repair").pictures)
    return pictures.load_png(
        pictures.repair_png(data.images(spread=True), png_dir), png_dir
    ).drop("path", "png")


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and PNG file counts per split, and the count and length range of the stored vectors."""
    data = Dataset(spark, data_dir)
    split_counts = audit.split_counts(data.labels(), data.table("png_files"))
    return split_counts.unionByName(
        audit.vector_counts(data.table("image_embeddings")), allowMissingColumns=True
    )


def audit_image_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images that cannot be recommended or shown, and files and vectors that belong to no image."""
    data = Dataset(spark, data_dir)
    return audit.coverage_problems(
        data.labels(), data.table("png_files"), data.table("image_embeddings")
    )
