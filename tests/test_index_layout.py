"""Tests for the I/O cost of querying and updating a stored index, measured in rows read and written by tasks."""

import math

import numpy as np
import pytest

from semblance import workflow
from semblance.neighbors.scoped_probes import CANDIDATES_PER_RESULT
from semblance.operators.joins import MAX_PUSHDOWN_KEYS
from semblance.operators.recommend import (
    lists_for,
    lookup_embedding,
    recommendation_lists,
    recommended_ids,
)
from semblance.sources.partitioned import PAGE_ROWS, KeyedTable
from semblance.store.vector_index import VectorIndex
from semblance.store.workspace import Workspace
from semblance.streaming import serving
from tests import brute_force
from tests.helpers import (
    make_change_feed,
    make_clustered_vectors,
    collect_by_key,
    make_matrix_df,
    rows,
    capture_io_metrics,
    make_vector_df,
)

COUNT, DIMENSION = 40_000, 4
MATRIX = make_clustered_vectors(COUNT, DIMENSION)
CHANGE_FEED_SCHEMA = (
    "image_id bigint, embedding array<float>, change_type string, commit_version bigint"
)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Workspace:
    """Create a workspace with an index synced to a ``MATRIX`` table. Tests only change it far from the lowest ids' vectors."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("shop")))
    workflow.set_up_store(workspace, DIMENSION)
    workspace.vector_table().replace(make_matrix_df(spark, MATRIX))
    workspace.index().sync()
    return workspace


def ids(spark, *image_ids: int):
    return spark.createDataFrame(
        [(image_id,) for image_id in image_ids], "image_id bigint"
    ).coalesce(1)


def exact_neighbor_lists(matrix: np.ndarray, query_ids) -> dict:
    neighbors = brute_force.nearest(
        {key: matrix[key] for key in query_ids},
        dict(enumerate(matrix)),
        5,
        others_only=True,
    )
    return brute_force.to_id_lists(neighbors)


def test_point_lookup_reads_one_directory_page_and_one_cell_page(spark, shop, tmp_path):
    with capture_io_metrics(spark, tmp_path) as io_metrics:
        assert collect_by_key(
            lookup_embedding(ids(spark, 42), shop.index().snapshot())
        ) == {42: MATRIX[42].tolist()}
    assert io_metrics["read"] < 2.1 * PAGE_ROWS


@pytest.mark.parametrize("key", [["image_id"], ["split", "image_id"]])
def test_small_lookup_reads_one_page_per_key_regardless_of_bucket_size(
    spark, tmp_path, key
):
    table = KeyedTable(spark, str(tmp_path / "table"), key, least_bucket_rows=COUNT)
    split_expr = "'train' AS split"
    table.replace(make_matrix_df(spark, MATRIX).selectExpr(split_expr, "*"))
    for count in (0, 1, 30, MAX_PUSHDOWN_KEYS + 1):
        existing_ids = [*range(0, 150 * count, 150)]
        lookup_keys = (
            ids(spark, *existing_ids, *existing_ids[:1], -1, None)
            .selectExpr(split_expr, "*")
            .checkpoint()
        )
        with capture_io_metrics(spark, tmp_path) as io_metrics:
            actual = collect_by_key(table.matching(lookup_keys).drop("split"))
        assert actual == {
            image_id: MATRIX[image_id].tolist() for image_id in existing_ids
        }
        assert io_metrics["read"] <= (count + 1) * PAGE_ROWS


def test_request_batch_reads_only_rows_needed_for_its_ids(spark, shop, tmp_path):
    recommender = serving.make_live_index_recommender(shop)
    recommender(spark.range(100, COUNT).toDF("image_id"))
    for query_ids, max_rows_read in (([1, 2], COUNT / 2), ([2, 500], COUNT / 4)):
        with capture_io_metrics(spark, tmp_path) as io_metrics:
            recommendations = collect_by_key(
                recommender(ids(spark, *query_ids)).select(
                    "image_id", "recommended_image_ids"
                )
            )
        assert (
            recommendations == exact_neighbor_lists(MATRIX, query_ids)
            and io_metrics["read"] < max_rows_read
        )


def test_incremental_sync_rewrites_only_affected_partitions_and_preserves_point_lookups(
    spark, shop, tmp_path
):
    index = shop.index()
    updates = {1000 * i + 7: [50.0 + i] * DIMENSION for i in range(20, 40)}
    before = index.storage.latest()
    old_cells = collect_by_key(index.snapshot().vectors.select("image_id", "cell_id"))
    shop.vector_table().put(make_vector_df(spark, updates))
    with capture_io_metrics(spark, tmp_path) as io_metrics:
        index.sync()
    new_cells = collect_by_key(index.snapshot().vectors.select("image_id", "cell_id"))
    affected_partitions = {
        f"part={cell_by_id[image_id]}"
        for image_id in updates
        for cell_by_id in (old_cells, new_cells)
    }
    assert {
        part.partition("/")[2]
        for part in {*before.parts} - {*index.storage.latest().parts}
    } == affected_partitions
    directory_version = index.directory.latest()
    rewritten_entries = index.directory.rewritten(
        directory_version, index.directory.version(directory_version.number - 1)
    ).count()
    assert io_metrics["written"] - rewritten_entries < COUNT / 6

    with capture_io_metrics(spark, tmp_path) as io_metrics:
        fetched = lookup_embedding(ids(spark, 20_007), index.snapshot())
        assert collect_by_key(fetched) == {20_007: updates[20_007]}
    assert (
        len({file.rpartition("/")[0] for file in fetched.inputFiles()}) == 1
        and io_metrics["read"] < COUNT / 8
    )


def test_sync_failing_between_writes_is_atomic_and_retryable(
    spark, workspace, monkeypatch
):
    index = workspace.index()
    feed = spark.createDataFrame(
        [(1, [8.5], "insert", 1), (2, [2.0], "delete", 1)], CHANGE_FEED_SCHEMA
    )
    index.create(make_vector_df(spark, {i: [i] for i in range(9)}), dimension=1)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VectorIndex, "_commit")
        index.apply_changes(feed)
    assert collect_by_key(lookup_embedding(ids(spark, 1, 2), index.snapshot())) == {
        1: [1.0],
        2: [2.0],
    }
    index.apply_changes(feed)
    assert collect_by_key(lookup_embedding(ids(spark, 1, 2), index.snapshot())) == {
        1: [8.5],
        2: None,
    }
    assert index.snapshot().row_count == index.snapshot().vectors.count() == 8


def test_duplicates_remain_searchable_after_deleting_smallest_ids(spark, workspace):
    matrix = make_clustered_vectors(900, 4)
    matrix[:400] = matrix[0]
    index = workspace.index()
    index.create(make_matrix_df(spark, matrix), 4)
    index.apply_changes(
        spark.createDataFrame(
            [(image_id, [], "delete", 1) for image_id in range(200)], CHANGE_FEED_SCHEMA
        )
    )
    snapshot = index.snapshot()
    for probing in (snapshot.probes(2), snapshot.probing(1.0)):
        recommendations = recommendation_lists(
            snapshot, ids(spark, 399), probing=probing
        )
        assert collect_by_key(recommended_ids(recommendations)) == {
            399: [200, 201, 202, 203, 204]
        }


def test_probes_skip_cells_emptied_by_deletes(spark, workspace):
    matrix = make_clustered_vectors(2500, 4)
    index = workspace.index()
    index.create(make_matrix_df(spark, matrix), 4)
    deleted_ids = np.argsort(np.linalg.norm(matrix - matrix[0], axis=1))[:1200]
    index.apply_changes(make_change_feed(spark, dict.fromkeys(deleted_ids)))
    snapshot = index.snapshot()
    probes = snapshot.probes(3)
    cell_by_id = collect_by_key(snapshot.vectors.select("image_id", "cell_id"))
    cells_by_distance = np.argsort(
        np.linalg.norm(snapshot.centres.cells.centres - matrix[0], axis=1)
    )
    assert not any(
        snapshot.cell_sizes[cell] for cell in cells_by_distance[: probes.count]
    )

    nonempty_cells = [cell for cell in cells_by_distance if snapshot.cell_sizes[cell]]
    required_probes = (
        np.searchsorted(
            np.cumsum(np.take(snapshot.cell_sizes, nonempty_cells)),
            CANDIDATES_PER_RESULT * (5 + 1),
        )
        + 1
    )
    probed_cells = nonempty_cells[: max(probes.count, required_probes)]
    exact = brute_force.nearest(
        {0: matrix[0]},
        {key: matrix[key] for key in cell_by_id if cell_by_id[key] in probed_cells},
        5,
    )
    recommendations = lists_for(
        make_vector_df(spark, {0: matrix[0]}), snapshot, probing=probes
    )
    assert collect_by_key(recommended_ids(recommendations)) == brute_force.to_id_lists(
        exact
    )
    assert 0 < len(recommendations.inputFiles()) <= len(probed_cells)


@pytest.mark.parametrize("plans", ["chosen_plans", "large_plans"])
def test_search_includes_remaining_duplicates_when_k_exceeds_probed_rows(
    spark, workspace, request, plans
):
    request.getfixturevalue(plans)
    workspace.index().create(make_matrix_df(spark, np.ones((400, 4))), 4)
    snapshot = workspace.index().snapshot()
    recommendations = recommendation_lists(
        snapshot, ids(spark, 0), k=300, probing=snapshot.probes(1)
    )
    assert collect_by_key(recommended_ids(recommendations)) == {0: [*range(1, 301)]}
