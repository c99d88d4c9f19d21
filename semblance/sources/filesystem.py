"""Metadata operations on any file system accessible through the session's Hadoop configuration."""

from pyspark.sql import SparkSession


def qualify(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, so it resolves the same way on every node."""
    fs, path = resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = resolve(spark, location)
    fs.mkdirs(path)


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of the location's immediate subdirectories."""
    fs, path = resolve(spark, location)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isDirectory()
    )


def get_storage_usage(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the location's file count and total size in bytes, including subdirectories."""
    fs, path = resolve(spark, location)
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    fs, path = resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = resolve(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = resolve(spark, source)
    _, target_path = resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
