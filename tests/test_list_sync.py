"""Tests that recommendations synced from an index stay exact and that small changes need little I/O."""

import numpy as np
import pytest

from semblance.neighbors import clustering
from semblance.neighbors.cells import Cells
from semblance.neighbors.clustering import Centres
from semblance.neighbors.reach import cell_lower_bounds
from semblance.operators.recommend import recommended_ids
from semblance.store import recommendation_table
from semblance.store.vector_index import Snapshot
from semblance.store.workspace import Workspace
from semblance.streaming.serving import make_synced_recommender
from tests import brute_force
from tests.helpers import (
    make_change_feed,
    make_clustered_vectors,
    collect_by_key,
    make_matrix_df,
    make_vector_df,
)


class Shop:
    """Test harness holding an index, its recommendation table and the expected vectors."""

    def __init__(self, workspace: Workspace, matrix: np.ndarray):
        self.index = workspace.index()
        self.table = workspace.recommendation_table()
        self.vectors = dict(enumerate(matrix))
        self.index.create(
            make_vector_df(workspace.spark, self.vectors), matrix.shape[1]
        )
        self.table.sync(self.index.snapshot())

    def change(self, changes: dict) -> None:
        self.index.apply_changes(
            make_change_feed(self.index.spark, changes, self.index.snapshot().version)
        )
        self.vectors = {
            key: vector
            for key, vector in (self.vectors | changes).items()
            if vector is not None
        }

    def assert_exact_after_sync(self) -> None:
        self.table.sync(self.index.snapshot())
        exact = (
            brute_force.nearest(self.vectors, self.vectors, 5, others_only=True)
            if self.vectors
            else {}
        )
        assert collect_by_key(
            recommended_ids(self.table.read())
        ) == brute_force.to_id_lists(exact)


def make_grid_vectors(count: int, seed: int) -> np.ndarray:
    """Generate vectors on an integer grid, with many duplicates and distance ties."""
    return np.random.default_rng(seed).integers(0, 7, size=(count, 3)).astype("f8")


@pytest.mark.parametrize("centres_at_once", [7, 1000])
def test_cell_lower_bounds_never_exceed_true_distances(
    spark, workspace, monkeypatch, centres_at_once
):
    monkeypatch.setattr(clustering, "CENTRE_BYTES", centres_at_once * 8 * 4)
    matrix = make_clustered_vectors(2000, 4).astype("f8")
    points = make_clustered_vectors(2003, 4)[-3:]
    cells = Cells(matrix[:30])
    lower_bounds = cell_lower_bounds(
        make_matrix_df(spark, points).toDF("id", "vector"), Centres.of(spark, cells)
    )
    distances = np.linalg.norm(matrix[:, None] - points, axis=2).min(axis=1)
    assert (
        lower_bounds[cells.nearest(matrix)] <= distances
    ).all() and np.count_nonzero(lower_bounds) >= 27


def test_sync_is_exact_with_ties_outliers_skipped_versions_and_rebuilds(workspace):
    shop = Shop(workspace, np.vstack([make_grid_vectors(500, 0), [[900.0, 0, 0]]]))
    shop.change(
        {
            -1: shop.vectors[3],
            1000: shop.vectors[4],
            5: None,
            6: np.array([100.0, 0, 0]),
        }
    )
    shop.assert_exact_after_sync()
    shop.change(dict.fromkeys(range(6, 40)))
    shop.change(dict(enumerate(make_grid_vectors(20, 1), 30)))
    shop.assert_exact_after_sync()
    shop.index.rebuild(accept_unsettled=True)
    shop.change({-1: None, 2000: np.array([800.0, 0, 0])})
    shop.assert_exact_after_sync()


def test_sync_is_exact_without_broadcasts(workspace, request):
    shop = Shop(workspace, make_grid_vectors(200, 2))
    shop.change({-1: shop.vectors[3], 5: None, 6: shop.vectors[7]})
    request.getfixturevalue("large_plans")
    shop.assert_exact_after_sync()


def test_sync_handles_empty_index_and_lists_shorter_than_k(workspace):
    shop = Shop(workspace, np.zeros((0, 3)))
    for changes in (
        dict(enumerate(make_grid_vectors(3, 3))),
        {9: np.array([1e6, 0, 0])},
        dict.fromkeys(range(10)),
    ):
        shop.change(changes)
        shop.assert_exact_after_sync()


def test_incremental_sync_reads_few_cells_and_recomputes_only_changed_lists(
    workspace, monkeypatch
):
    shop = Shop(workspace, make_clustered_vectors(20_000, 4))
    cells_read = set()
    query_counts = []
    initial_version = shop.table.storage.version().number
    in_cells = Snapshot.in_cells
    lists_for = recommendation_table.lists_for

    def spy_in_cells(snapshot, cell_ids, *args):
        cells_read.update(cell_ids)
        return in_cells(snapshot, cell_ids, *args)

    def spy_lists_for(queries, *args, **kwargs):
        query_counts.append(queries.count())
        return lists_for(queries, *args, **kwargs)

    shop.change({7: None, 10**6: shop.vectors[8] + np.float32(0.01)})
    with monkeypatch.context() as patch:
        patch.setattr(Snapshot, "in_cells", spy_in_cells)
        patch.delattr(Snapshot, "vectors")
        patch.setattr(recommendation_table, "lists_for", spy_lists_for)
        shop.table.sync(shop.index.snapshot())
        shop.table.sync(shop.index.snapshot())
    changed = collect_by_key(shop.table.changes_since(initial_version))
    assert changed.pop(7) == ("removed", None) and changed[10**6][0] == "added"
    assert (
        query_counts == [len(changed)]
        and len(cells_read) < shop.index.snapshot().layout.cell_count / 2
    )
    exact = brute_force.nearest(
        {key: shop.vectors[key] for key in changed}, shop.vectors, 5, others_only=True
    )
    assert {key: ids for key, (_, ids) in changed.items()} == brute_force.to_id_lists(
        exact
    )


def test_recommender_syncs_with_index_before_serving(spark, workspace):
    shop = Shop(workspace, np.arange(20.0)[:, None])
    recommender = make_synced_recommender(workspace)
    requests = spark.range(-1, 1).toDF("image_id")
    assert collect_by_key(recommender(requests)) == {0: ([1, 2, 3, 4, 5], 1, None)}
    shop.change({2: None})
    assert collect_by_key(recommender(requests)) == {0: ([1, 3, 4, 5, 6], 2, None)}
