"""Working storage that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from semblance.sources import filesystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory on shared storage, setting it if needed.

    Defaults to a directory inside the warehouse, which must not be a local path when running on a cluster.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        if not (current_dir or "").startswith(
            filesystem.qualify(spark, configured_dir).rstrip("/") + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        warehouse_dir = filesystem.qualify(
            spark, spark.conf.get("spark.sql.warehouse.dir")
        )
        sc.setCheckpointDir(
            f"{require_shared_location(warehouse_dir, sc.master)}/_scratch"
        )
    return sc.getCheckpointDir()


def require_shared_location(location: str, master: str) -> str:
    """Return ``location``, or raise ``ValueError`` if it is a local path that cluster executors may not share."""
    if location.startswith("file:") and not master.startswith("local"):
        raise ValueError(
            f"{location} is local to one machine: set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return location


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, preserving its partitions."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()
