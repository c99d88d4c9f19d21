"""Tests for tables, the vector store and file storage."""

import logging
import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from semblance import workflow
from semblance.operators.images import pack_pixels, unpack_pixels
from semblance.operators.pictures import export_png, repair_png
from semblance.operators.validation import get_valid_vectors, get_rejected_vectors
from semblance.scratch import new_folder, require_shared_location
from semblance.sources.dataset import Dataset
from semblance.sources.files import Folder, read_files, write_files
from semblance.sources.partitioned import KeyedTable
from semblance.store import cell_layout
from semblance.store.vector_table import InvalidVectorsError
from semblance.store.workspace import Workspace
from tests import brute_force
from tests.helpers import collect_by_key, rows, capture_io_metrics, make_vector_df

VECTORS_SCHEMA = "image_id bigint, embedding array<float>"
CHANGE_FEED_SCHEMA = f"{VECTORS_SCHEMA}, change_type string, commit_version bigint"


def collect_vectors(vectors_df) -> dict:
    return collect_by_key(vectors_df.select("image_id", "embedding"))


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    assert urlparse(new_folder(spark, "x")).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_local_scratch_path_is_rejected_on_cluster():
    assert require_shared_location(
        "file:/warehouse", "local[8]"
    ) and require_shared_location("hdfs:///warehouse", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        require_shared_location("file:/warehouse", "yarn")


def test_failed_write_preserves_existing_rows(spark, workspace):
    table = workspace.keyed_table("numbers", ["id"])
    table.replace(spark.range(3))
    failing_df = spark.range(0, 10, 1, 2).selectExpr(
        "IF(id < 9, id, raise_error('disk full')) AS id"
    )
    for write in (table.replace, table.merge):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert sorted(rows(workspace.keyed_table("numbers", ["id"]).read())) == [
            (0,),
            (1,),
            (2,),
        ]


def test_reads_have_snapshot_isolation(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(table.read().filter("id > 0"))
    assert (snapshot_df.count(), table.read().count()) == (3, 2)


@pytest.mark.parametrize("base_rows", [1, 20_000])
def test_merge_keeps_latest_row_per_key(spark, workspace, base_rows):
    table = workspace.keyed_table("numbers", ["id"])
    table.replace(spark.range(0, base_rows, 1, 1).withColumn("age", F.lit(0)))
    expected = dict.fromkeys(range(base_rows), 0)
    for step, age in enumerate([3, 1, 4, 2]):
        table.merge(
            spark.range(step, step + 3, 1, 1).withColumn("age", F.lit(age)),
            newest_by=["age"],
        )
        expected |= {
            key: max(age, expected.get(key, 0)) for key in range(step, step + 3)
        }
    assert collect_by_key(table.read()) == expected


def test_merge_reads_and_rewrites_only_affected_buckets(spark, workspace, tmp_path):
    table = KeyedTable(spark, workspace.path("numbers"), ["id"], least_bucket_rows=1000)
    table.replace(spark.range(30_000).withColumn("age", F.lit(1)))
    before = table.latest()
    batch_df = spark.createDataFrame(
        [(7, 2), (5000, 0), (99_999, 0)], "id bigint, age int"
    )
    with capture_io_metrics(spark, tmp_path) as io_metrics:
        table.merge(batch_df, newest_by=["age"])
    after = table.latest()
    assert collect_by_key(table.read()) == dict.fromkeys(range(30_000), 1) | {
        7: 2,
        99_999: 0,
    }
    assert (
        len({*before.parts} - {*after.parts}) == 2
        and io_metrics["read"] < 8000
        and io_metrics["written"] < 4000
    )
    assert all(Path(urlparse(table.folder).path, part).is_dir() for part in after.parts)
    table.merge(batch_df, newest_by=["age"])
    assert table.latest().parts == after.parts


def test_growing_table_is_rebucketed_without_breaking_key_lookups(spark, workspace):
    table = KeyedTable(
        spark, workspace.path("numbers"), ["kind", "id"], least_bucket_rows=100
    )
    bucket_counts = []
    for num_rows in (100, 150, 1000, 1100):
        table.merge(
            spark.range(num_rows).selectExpr(
                "string(id % 2) AS kind", "(id - 50) * 1099511627776 AS id"
            )
        )
        bucket_counts.append(len(table.latest().parts))
    keys_df = spark.createDataFrame(
        [("0", -50 * 2**40), ("1", 999 * 2**40), ("1", 0)], "kind string, id bigint"
    )
    assert bucket_counts == [1, 1, 10, 10] and table.read().count() == 1100
    assert sorted(rows(table.matching(keys_df))) == sorted(rows(keys_df))[::2]


def test_named_table_is_recovered_from_storage_after_view_is_dropped(spark, workspace):
    workspace.namespace.overwrite_table("numbers", spark.range(3))
    workspace.namespace.overwrite_table(
        "numbers", workspace.namespace.scan_table("numbers").selectExpr("-id AS x")
    )
    spark.sql(f"DROP VIEW {workspace.namespace.name}.numbers")
    recovered_df = Workspace(spark, workspace.folder).namespace.scan_table("numbers")
    assert recovered_df.columns == ["x"] and sorted(rows(recovered_df)) == [
        (-2,),
        (-1,),
        (0,),
    ]


@pytest.mark.parametrize(
    "rule, bad_row",
    {
        "null_id": (None, [1.0, 0.0]),
        "repeated_id": (2, [1.0, 0.0]),
        "null_vector": (3, None),
        "wrong_length": (3, [1.0]),
        "null_element": (3, [1.0, None]),
        "not_finite": (3, [1.0, float("nan")]),
    }.items(),
)
def test_vector_table_rejects_invalid_rows(spark, workspace, rule, bad_row):
    table = workspace.create_vector_table(dimension=2)
    input_df = spark.createDataFrame(
        [(2, [0.0, 1.0]), bad_row], VECTORS_SCHEMA
    ).coalesce(1)
    for write in (table.replace, table.upsert):
        with pytest.raises(InvalidVectorsError, match=rule):
            write(input_df)
    assert table.read().isEmpty()


def test_rejected_rows_include_rejection_reason(spark):
    input_rows = [
        (1, [1.0]),
        (1, [1.0]),
        (1, []),
        (2, [1.0]),
        (2, [2.0]),
        (None, None),
        (3, None),
    ]
    input_df = spark.createDataFrame(input_rows, VECTORS_SCHEMA)
    valid_df = get_valid_vectors(input_df, dimension=1)
    rejected_df = get_rejected_vectors(input_df, dimension=1)
    assert rows(valid_df) == [(1, [1.0])]
    reasons = sorted((reason, image_id) for image_id, _, reason in rows(rejected_df))
    assert reasons == [
        *[("conflicting_vectors", 2)] * 2,
        ("null_id", None),
        ("null_vector", 3),
        ("wrong_length", 1),
    ]


def test_apply_changes_ignores_stale_and_duplicate_changes(spark, workspace):
    table = workspace.create_vector_table(dimension=1)
    index = workspace.index()
    table.replace(make_vector_df(spark, {1: [1.0], 2: [2.0], 3: [3.0]}))
    index.create(table.read(), dimension=1)
    newer_df = spark.createDataFrame(
        [(1, [1.0], "delete", 5), (2, [5.0], "insert", 5), (3, [], "insert", 5)],
        CHANGE_FEED_SCHEMA,
    )
    older_df = spark.createDataFrame(
        [(1, [4.0], "insert", 4), (2, [2.0], "delete", 5), (3, [4.0], "insert", 4)],
        CHANGE_FEED_SCHEMA,
    )
    for changes_df in (newer_df, older_df, newer_df):
        table.apply_changes(changes_df)
        index.apply_changes(changes_df)
    index.rebuild()
    index.apply_changes(older_df)
    assert collect_vectors(table.read()) == {2: [5.0], 3: []}
    assert collect_vectors(index.snapshot().vectors) == {2: [5.0]}


def test_sync_applies_only_changed_rows(spark, workspace, caplog):
    vectors = {image_id: [float(image_id), 1.0] for image_id in range(50)}
    workflow.set_up_store(workspace, dimension=2)
    table = workspace.vector_table()
    index = workspace.index()
    with caplog.at_level(logging.INFO, "semblance"):
        table.replace(make_vector_df(spark, vectors))
    assert "{'vectors': 50, 'min_length': 2, 'max_length': 2}" in caplog.text
    index.sync()
    before = index.snapshot()

    updated_vectors = {key: vector for key, vector in vectors.items() if key != 7} | {
        8: [0.5, 0.5],
        99: [9.0, 9.0],
    }
    table.replace(make_vector_df(spark, updated_vectors))
    index.sync()
    index.sync()
    latest = index.storage.latest()
    assert (
        collect_vectors(index.snapshot().vectors) == updated_vectors
        and collect_vectors(before.vectors) == vectors
    )
    assert latest.number == before.version + 1
    assert collect_by_key(
        index.directory.read().filter("last_version IS NOT NULL")
    ).keys() == {7, 8, 99}


def test_sync_after_merges_does_not_refit_centroids_as_table_grows(
    spark, workspace, monkeypatch
):
    workflow.set_up_store(workspace, dimension=1)
    table = workspace.vector_table()
    index = workspace.index()
    new_vectors = {key: [key] for key in range(10, 90)}
    table.replace(make_vector_df(spark, {1: [1.0], 2: [2.0], 3: [3.0]}))
    index.sync()
    table.put(make_vector_df(spark, {3: [0.0], 4: [4.0], 5: [5.0]} | new_vectors))
    table.apply_changes(
        spark.createDataFrame(
            [(1, [1.0], "delete", 1), (5, [5.0], "delete", 1)], CHANGE_FEED_SCHEMA
        )
    )
    monkeypatch.delattr("semblance.store.cell_layout.fit_centres")
    index.sync()
    assert (
        collect_vectors(index.snapshot().vectors)
        == {2: [2.0], 3: [0.0], 4: [4.0]} | new_vectors
    )


def test_initial_and_incremental_syncs_quarantine_invalid_vectors(spark, workspace):
    workflow.set_up_store(workspace, dimension=2)
    table = workspace.vector_table()
    index = workspace.index()
    initial_vectors = {1: [1.0, 1.0], 2: [2.0, 2.0], 3: [3.0], 4: [4.0, 4.0, 4.0]}
    table.replace(make_vector_df(spark, initial_vectors), allow_unsound=True)
    index.sync()
    assert collect_vectors(index.snapshot().vectors) == {1: [1.0, 1.0], 2: [2.0, 2.0]}
    changes = [
        (2, [None, 2.0], "update_postimage", 1),
        (3, [3.0, 3.0], "update_postimage", 1),
        (5, [], "insert", 1),
    ]
    table.apply_changes(spark.createDataFrame(changes, CHANGE_FEED_SCHEMA))
    index.sync()
    assert collect_vectors(index.snapshot().vectors) == {1: [1.0, 1.0], 3: [3.0, 3.0]}
    assert collect_vectors(index.quarantine.read()) == {
        3: [3.0],
        4: [4.0, 4.0, 4.0],
        2: [None, 2.0],
        5: [],
    }


def test_reassigned_vector_is_removed_from_previous_cell(spark, workspace, monkeypatch):
    monkeypatch.setattr(cell_layout, "LEAST_FOLDER_ROWS", 1)
    index = workspace.index()
    vectors = {image_id: [image_id] for image_id in range(100)}
    index.create(make_vector_df(spark, vectors), dimension=1)
    before = index.storage.latest()
    index.apply_changes(
        spark.createDataFrame([(0, [99.0], "update_postimage", 1)], CHANGE_FEED_SCHEMA)
    )
    assert collect_vectors(index.snapshot().vectors) == vectors | {0: [99.0]}
    assert (
        len(before.parts) == 10
        and len({*before.parts} - {*index.storage.latest().parts}) == 2
    )


def test_apply_changes_updates_filter_columns(spark, workspace):
    index = workspace.index()
    index.create(
        make_vector_df(spark, {1: [1.0], 2: [2.0]}).withColumn("label", F.lit(7)),
        dimension=1,
    )
    index.apply_changes(
        spark.createDataFrame(
            [(2, [3.0], "update_postimage", 1, 8)], f"{CHANGE_FEED_SCHEMA}, label int"
        )
    )
    assert collect_by_key(index.snapshot().vectors.select("image_id", "label")) == {
        1: 7,
        2: 8,
    }


def test_create_does_not_overwrite_existing_index(spark, workspace):
    workspace.index().create(make_vector_df(spark, {1: [1.0]}), dimension=1)
    workspace.index().create(make_vector_df(spark, {2: [2.0]}), dimension=1)
    assert collect_vectors(workspace.index().snapshot().vectors) == {1: [1.0]}


@pytest.mark.parametrize("copies", [[300], [120, 100, 80], [899]])
def test_rebuild_splits_cells_skewed_by_duplicate_vectors(spark, workspace, copies):
    matrix = np.random.default_rng(0).integers(-64, 64, (900, 8)) / 64
    matrix[: sum(copies)] = np.repeat(matrix[: len(copies)], copies, axis=0)
    index = workspace.index()
    index.create(make_vector_df(spark, dict(enumerate(matrix))), dimension=8)
    index.rebuild()
    image_ids, cell_ids, vectors = zip(
        *sorted(
            rows(index.snapshot().vectors.select("image_id", "cell_id", "embedding"))
        )
    )
    assert (
        image_ids == tuple(range(900))
        and len(set(cell_ids)) <= 60
        and np.bincount(cell_ids).max() <= 90
    )
    assert brute_force.nearest_centroid_accuracy(cell_ids, vectors) >= 0.9


def test_pack_and_unpack_pixels_round_trip(spark, awkward):
    wide_df = spark.read.parquet(f"{awkward.folder}/test_pixels.parquet")
    assert unpack_pixels(pack_pixels(wide_df)).toArrow().to_pylist() == awkward.table(
        "test_pixels"
    )


def test_write_files_prevents_path_traversal(spark, tmp_path):
    files = {
        path: path.encode()
        for path in [
            "../../up",
            "/absolute",
            "a/./b",
            "a//b",
            "a/b",
            "a/%..",
            "a/%41",
            "_x",
        ]
    }
    write_files(
        spark.createDataFrame(files.items(), "path string, content binary"),
        str(tmp_path / "deep/inside"),
    )
    assert all(
        path.is_relative_to(tmp_path / "deep/inside")
        for path in tmp_path.rglob("*")
        if path.is_file()
    )
    assert collect_by_key(read_files(spark, str(tmp_path / "deep/inside"))) == files


def test_mounted_folder_is_listed_lazily(tmp_path):
    for i in range(5000):
        (tmp_path / f"{i}.png").touch()
    folder = Folder(tmp_path.as_uri())
    tracemalloc.start()
    file_count = sum(is_file for _, is_file in folder.entries(None, recursive=True))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert file_count == 5000 and peak_bytes < 50_000


def test_remote_storage_supports_concurrent_reads_and_writes(tmp_path):
    folder = Folder(tmp_path.as_uri())
    paths = pa.array([f"{i % 3}/{i}" for i in range(100)])
    # SubTreeFileSystem is not a LocalFileSystem, so it is treated as remote storage.
    folder._system, folder._root = (
        fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
        "bucket",
    )
    folder.for_each(folder.write, paths, paths.cast(pa.binary()))
    assert folder.for_each(folder.read, paths) == paths.cast(pa.binary()).to_pylist()
    assert {
        path for path, is_file in folder.entries(None, recursive=True) if is_file
    } == {*paths.to_pylist()}


def test_png_export_is_idempotent_and_repair_rewrites_only_corrupt_files(
    spark, awkward, tmp_path
):
    images_df = Dataset(spark, awkward.folder).images().checkpoint()
    for _ in range(2):
        export_png(images_df, str(tmp_path))

    def get_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    initial_mtimes = get_mtimes()
    corrupt_path = tmp_path / "images/test/3.png"
    assert len(initial_mtimes) == images_df.count()
    corrupt_path.write_bytes(b"")
    assert rows(repair_png(images_df, str(tmp_path)).filter("action != 'kept'")) == [
        ("test", 3, "replaced")
    ]
    assert rows(repair_png(images_df, str(tmp_path)).filter("action != 'kept'")) == []
    assert [
        path
        for path, mtime in get_mtimes().items()
        if mtime != initial_mtimes.get(path)
    ] == [corrupt_path]
