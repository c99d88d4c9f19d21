"""Shared helpers for building test data and comparing results."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_by_key(df: DataFrame, key_columns: int = 1) -> dict:
    """Collect rows into a dict keyed by the leading columns, which must be unique. One-element tuples are unwrapped."""

    def unwrap(values: tuple):
        return values[0] if len(values) == 1 else values

    records = rows(df)
    by_key = {unwrap(row[:key_columns]): unwrap(row[key_columns:]) for row in records}
    assert len(by_key) == len(records), "a key occurs twice"
    return by_key


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within the tolerance."""
    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{str(actual_row)[:300]} is not {str(expected_row)[:300]}"


def assert_agrees_with_sql(result_df: DataFrame, query: str, folder: str) -> None:
    """Assert that the columns and rows match DuckDB's result for the query over the Parquet tables in the folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            if table_path.stem in query:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def assert_same_vectors(actual: dict, expected: dict, tolerance: float = 1e-5) -> None:
    assert actual.keys() == expected.keys()
    assert all(
        np.linalg.norm(np.subtract(actual[key], expected[key])) <= tolerance
        for key in expected
    )


def make_vector_df(spark: SparkSession, vectors: dict) -> DataFrame:
    records = [
        (int(image_id), [float(element) for element in vector])
        for image_id, vector in vectors.items()
    ]
    return spark.createDataFrame(
        records, "image_id bigint, embedding array<float>"
    ).coalesce(2)


def make_change_feed(spark: SparkSession, vectors: dict, version: int = 1) -> DataFrame:
    """Build a single-commit change feed that inserts the given vectors and deletes the ids mapped to None."""
    df = make_vector_df(
        spark,
        {key: [] if vector is None else vector for key, vector in vectors.items()},
    )
    change_type_expr = "if(size(embedding) = 0, 'delete', 'insert') AS change_type"
    return df.selectExpr("*", change_type_expr, f"{version}L AS commit_version")


def make_matrix_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Build a checkpointed DataFrame from the matrix rows, using the row indices as ids."""
    table = pa.table(
        {
            "image_id": np.arange(len(matrix)),
            "embedding": list(matrix.astype(np.float32)),
        }
    )
    return spark.createDataFrame(table).repartition(4).checkpoint()


def make_clustered_vectors(count: int, dimension: int, seed: int = 0) -> np.ndarray:
    """Generate vectors in ten overlapping Gaussian clusters."""
    rng = np.random.default_rng(seed)
    centroids = 2 * rng.normal(size=(10, dimension))
    return (
        centroids[np.arange(count) % 10] + rng.normal(size=(count, dimension))
    ).astype("f4")


@contextmanager
def capture_io_metrics(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a Counter of task metrics, populated on exit, with the rows ``read`` from and ``written`` to files.

    It also holds ``shuffled_bytes`` (shuffle bytes written) and ``result_bytes`` (bytes sent to the driver).
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    io_metrics = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, *listener_args, conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield io_metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            io_metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            io_metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
            io_metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            io_metrics["result_bytes"] += task_metrics["Result Size"]


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _is_close(left, right, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return False
