"""Spark session setup and utilities."""

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from weakref import WeakSet

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import SparkSession

from semblance.scratch import new_folder
from semblance.sources import filesystem

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep batches from the wide pixel tables small enough to fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # These three reduce the overhead per expression, codegen stage and Python task, respectively.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.unix.domain.socket.enabled": "true",
    # Let Python workers reuse freed matrix memory instead of page-faulting on every allocation.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(64 << 20),
}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session and ship this package to its executors. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("semblance").config(
        map=_DEFAULTS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = f"{new_folder(spark, package_dir.name)}.zip"
    filesystem.write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    _shipped_contexts.add(spark.sparkContext)


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages with small inputs, which AQE would over-coalesce.

    Uses one partition per core. On a cluster, which may still scale out, uses at least ``spark.sql.shuffle.partitions``.
    """
    num_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return (
        num_cores
        if spark.sparkContext.master.partition("[")[0] == "local"
        else max(num_cores, shuffle_partitions)
    )


def get_max_collect_bytes(spark: SparkSession) -> int:
    """Return the largest result size that is safe to collect to the driver: one eighth of its maximum heap."""
    return getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory() // 8


def trim_driver_native_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the operating system.

    Compiling many plans briefly allocates hundreds of megabytes. The C allocator retains that memory in per-thread
    arenas, where it counts against the driver's container limit. No-op if the JVM does not support the command.
    """
    jvm = spark._jvm
    with suppress(Py4JError):
        mbean_server = getattr(
            jvm, "java.lang.management.ManagementFactory"
        ).getPlatformMBeanServer()
        mbean_name = getattr(jvm, "javax.management.ObjectName")(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments = getattr(jvm, "java.util.ArrayList")(
            [mbean_name, "systemTrimNativeHeap", None, None]
        ).toArray()
        # The server's implementation class is not exported, so Py4J can only access its methods through the interface.
        methods = (
            getattr(jvm, "java.lang.Class")
            .forName("javax.management.MBeanServer")
            .getMethods()
        )
        next(method for method in methods if method.getName() == "invoke").invoke(
            mbean_server, arguments
        )
