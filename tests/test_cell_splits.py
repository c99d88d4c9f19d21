"""Tests that splitting oversized cells preserves index invariants and leaves unaffected partitions untouched."""

import numpy as np
import pytest

from semblance.neighbors import clustering
from semblance.operators.recommend import (
    probed_neighbor_lists,
    recommendation_lists,
    recommended_ids,
)
from semblance.store.cell_layout import cell_count
from semblance.store.vector_index import VectorIndex
from tests import brute_force
from tests.helpers import (
    make_change_feed,
    make_clustered_vectors,
    collect_by_key,
    rows,
    capture_io_metrics,
    make_vector_df,
)


def build_test_index(spark, workspace, matrix: np.ndarray) -> tuple[VectorIndex, dict]:
    vectors = dict(enumerate(matrix))
    workspace.index().create(make_vector_df(spark, vectors), matrix.shape[1])
    return workspace.index(), vectors


def add(index: VectorIndex, vectors: dict, first_id: int, matrix: np.ndarray) -> None:
    new_vectors = dict(enumerate(matrix.astype("f4"), first_id))
    index.apply_changes(make_change_feed(index.spark, new_vectors))
    vectors |= new_vectors


def make_cluster(centroid: np.ndarray, count: int) -> np.ndarray:
    return centroid + 0.05 * np.random.default_rng(count).normal(
        size=(count, len(centroid))
    )


def assert_index_invariants(index: VectorIndex, vectors: dict) -> None:
    """Assert each vector is stored once under its nearest centroid, in a bounded cell reachable by search and lookup."""
    snapshot = index.snapshot()
    stored = collect_by_key(
        snapshot.vectors.select("image_id", "embedding", "centre_id", "cell_id")
    )
    assert {key: row[0] for key, row in stored.items()} == {
        key: vector.tolist() for key, vector in vectors.items()
    }
    matrix, centroid_ids, cell_ids = map(np.array, zip(*stored.values()))
    layout = snapshot.layout
    centroids = collect_by_key(snapshot.probed_centres.table)
    assert sorted(centroids) == [*range(layout.head_cells.stop)]
    distances = np.linalg.norm(
        matrix[:, None] - [centroids[i] for i in range(layout.centre_count)], axis=2
    )
    assert np.allclose(
        distances[np.arange(len(matrix)), centroid_ids], distances.min(axis=1)
    )
    assert (
        np.array([*range(layout.centre_count), *layout.overflow])[cell_ids]
        == centroid_ids
    ).all()
    assert all(
        (matrix[cell_ids == head] == centroids[head]).all()
        for head in layout.head_cells
    )
    assert (
        snapshot.cell_sizes
        == np.bincount(cell_ids, minlength=layout.cell_count).tolist()
    )
    assert max(snapshot.cell_sizes) <= 3 * cell_count(len(vectors))
    assert collect_by_key(
        index.directory.read().select("image_id", "cell_id").dropna()
    ) == dict(zip(stored, cell_ids))


def test_rebalance_splits_oversized_cell_and_reduces_probe_cost(spark, workspace):
    index, vectors = build_test_index(
        spark, workspace, make_clustered_vectors(20_000, 4)
    )
    assert index.rebalance()
    add(index, vectors, 10**6, make_cluster(vectors[0], 2000))
    skewed_snapshot = index.snapshot()
    before = index.storage.latest()
    assert max(skewed_snapshot.cell_sizes) > 1000 and index.rebalance()
    assert_index_invariants(index, vectors)
    old, new = (
        collect_by_key(snap.vectors.select("image_id", "cell_id"))
        for snap in (skewed_snapshot, index.snapshot())
    )
    affected_partitions = {
        f"part={cell_by_id[key]}"
        for key in vectors
        if old[key] != new[key]
        for cell_by_id in (old, new)
    }
    assert {
        part.partition("/")[2]
        for part in {*index.storage.latest().parts} - {*before.parts}
    } == affected_partitions
    assert (
        index.storage.rewritten(index.storage.latest(), before).count()
        < len(vectors) / 4
    )

    snapshot = index.snapshot()
    queries = {key: vectors[key] for key in range(10**6, 10**6 + 100)}
    actual = collect_by_key(
        probed_neighbor_lists(
            snapshot, make_vector_df(spark, queries), snapshot.probes(4)
        )
    )
    assert (
        max(
            sum(snapshot.cell_sizes[cell] for cell in cells)
            for cells, _ in actual.values()
        )
        < 1000
    )
    exact = brute_force.nearest(queries, vectors, 5, others_only=True)
    assert (
        sum(
            entry["distance"] <= exact[key][-1][0] + 1e-6
            for key in actual
            for entry in actual[key][1]
        )
        >= 450
    )


def test_rebalance_does_no_io_on_balanced_index(spark, workspace, tmp_path):
    index, _ = build_test_index(spark, workspace, np.arange(100, dtype="f4")[:, None])
    with capture_io_metrics(spark, tmp_path) as io_metrics:
        assert index.rebalance()
    assert io_metrics.total() == 0 and index.snapshot().version == 1


def test_inserted_duplicates_share_one_head_cell_with_smallest_ids(spark, workspace):
    matrix = make_clustered_vectors(1500, 4)
    matrix[:400], matrix[400:600] = matrix[0], matrix[401]
    index, vectors = build_test_index(spark, workspace, matrix)
    add(index, vectors, -300, np.repeat(matrix[:1], 300, axis=0))
    add(
        index,
        vectors,
        5000,
        np.vstack(
            [np.repeat(matrix[702:703], 250, axis=0), make_cluster(matrix[703], 400)]
        ),
    )
    assert index.rebalance()
    assert_index_invariants(index, vectors)

    snapshot = index.snapshot()
    queries = {key: vectors[key] for key in (399, 599, 5249)}
    assert snapshot.layout.heads == 3
    exact = brute_force.to_id_lists(
        brute_force.nearest(queries, vectors, 5, others_only=True)
    )
    for probing in (snapshot.probes(2), snapshot.probing(1.0)):
        recommendations = recommendation_lists(
            snapshot, make_vector_df(spark, queries), probing=probing
        )
        assert collect_by_key(recommended_ids(recommendations)) == exact


def test_cells_are_split_without_broadcasts(spark, workspace, request, monkeypatch):
    index, vectors = build_test_index(spark, workspace, make_clustered_vectors(200, 4))
    add(index, vectors, 1000, make_cluster(vectors[0], 100))
    request.getfixturevalue("large_plans")
    monkeypatch.setattr(clustering, "CENTRE_BYTES", 12 * 8 * 4)
    assert index.rebalance()
    assert_index_invariants(index, vectors)


def test_split_is_atomic_and_stale_changes_are_still_ignored(
    spark, workspace, monkeypatch
):
    index, vectors = build_test_index(spark, workspace, make_clustered_vectors(200, 4))
    add(index, vectors, 1000, make_cluster(vectors[0], 150))
    index.apply_changes(make_change_feed(spark, {1000: None}, version=2))
    deleted = vectors.pop(1000)
    before = sorted(rows(index.snapshot().vectors))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VectorIndex, "_commit")
        index.rebalance()
    assert sorted(rows(index.snapshot().vectors)) == before
    assert index.rebalance()
    index.apply_changes(
        make_change_feed(spark, {1000: deleted, 1001: deleted}, version=0)
    )
    assert_index_invariants(index, vectors)


def test_unsplittable_near_duplicates_trigger_rebuild(spark, workspace):
    index, vectors = build_test_index(spark, workspace, make_clustered_vectors(100, 2))
    add(
        index, vectors, 1000, np.column_stack([np.full(60, 1e3), 1e-20 * np.arange(60)])
    )
    index.keep_cells_small()
    assert_index_invariants(index, vectors)
    assert index.storage.properties()["fitted_rows"] == len(vectors)
