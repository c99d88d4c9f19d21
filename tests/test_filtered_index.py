"""Tests for label-filtered search on a stored index: results, cell selection and rows read."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from semblance.neighbors import scoped_probes
from semblance.operators import joins
from semblance.operators.search import neighbors_by_label
from semblance.store.vector_index import Snapshot, VectorIndex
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

COUNT = 20_000
DIMENSION = 8
RARE = 200
ABSENT = 77
MATRIX = make_clustered_vectors(COUNT, DIMENSION)

# One label per cluster, except for three images with a rare label and a few with a null label.
LABEL_EXPR = f"int(CASE WHEN image_id < 3 THEN {RARE} WHEN image_id % 997 != 0 THEN image_id % 10 END)"
LABELS = [RARE if key < 3 else key % 10 if key % 997 else None for key in range(COUNT)]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory) -> VectorIndex:
    vector_index = VectorIndex(spark, str(tmp_path_factory.mktemp("labelled")))
    vector_index.create(
        make_matrix_df(spark, MATRIX).withColumn("label", F.expr(LABEL_EXPR)), DIMENSION
    )
    return vector_index


def queries(spark, query_specs: list[tuple[int, int | None, int]]):
    """Build a DataFrame with one numbered query per (id, label, k) tuple."""
    query_rows = [
        (query_id, MATRIX[key].tolist(), label, k)
        for query_id, (key, label, k) in enumerate(query_specs)
    ]
    return spark.createDataFrame(
        query_rows, "number int, vector array<float>, filter_label int, k int"
    ).coalesce(1)


def search_neighbor_ids(spark, snapshot: Snapshot, query_specs: list, probing) -> dict:
    neighbor_lists = neighbors_by_label(
        queries(spark, query_specs).checkpoint(), snapshot, probing, as_rows=False
    )
    return collect_by_key(neighbor_lists.select("number", "neighbors.neighbor_id"))


def exact_neighbor_ids(key: int, label: int | None, k: int) -> list[int]:
    candidates = {
        image_id: vector
        for image_id, vector in enumerate(MATRIX)
        if label in (None, LABELS[image_id])
    }
    return brute_force.to_id_lists(
        brute_force.nearest({key: MATRIX[key]}, candidates, k)
    )[key]


def assert_label_counts_match(snapshot: Snapshot) -> None:
    assert collect_by_key(snapshot.label_counts, 3) == Counter(
        rows(snapshot.vectors.select("cell_id", "centre_id", "label"))
    )


@pytest.mark.parametrize("is_exact", [True, False])
def test_rare_and_absent_labels_read_only_matching_cells(
    spark, index, tmp_path, is_exact
):
    snapshot = index.snapshot()
    query_specs = [(15, RARE, 5), (15, ABSENT, 5), (16, -(2**31), 5)]
    with capture_io_metrics(spark, tmp_path) as io_metrics:
        actual = search_neighbor_ids(
            spark,
            snapshot,
            query_specs,
            snapshot.probing(1.0) if is_exact else snapshot.probes(),
        )
    assert (
        actual == {0: exact_neighbor_ids(*query_specs[0]), 1: [], 2: []}
        and len(actual[0]) == 3
    )
    assert io_metrics["read"] < COUNT / 5


def test_probes_return_full_lists_with_high_recall_for_distant_classes(spark, index):
    query_specs = [
        (key, label, k)
        for key in range(10, 20)
        for label, k in [(3, 5), (7, 400), (None, 5), (None, 900)]
    ]
    query_specs.append((11, 4, 2**31 - 1))
    snapshot = index.snapshot()
    actual = search_neighbor_ids(spark, snapshot, query_specs, snapshot.probes())
    exact = [exact_neighbor_ids(*spec) for spec in query_specs]
    assert [len(actual[query_id]) for query_id in range(len(query_specs))] == [
        *map(len, exact)
    ]
    assert (
        np.mean(
            [
                len({*actual[query_id]} & {*ids}) / len(ids)
                for query_id, ids in enumerate(exact)
            ]
        )
        >= 0.9
    )


def test_broadcast_and_join_plans_select_nearest_cells_with_enough_candidates(
    spark, index
):
    snapshot, min_probes = index.snapshot(), 3
    label_stats = snapshot.label_census
    centroids = snapshot.centres
    cell_labels = rows(snapshot.vectors.select("centre_id", "label"))
    query_specs = [
        (20, 3, 1),
        (21, 3, 300),
        (22, RARE, 5),
        (23, ABSENT, 5),
        (24, None, 1),
        (25, None, 500),
    ]

    def expected_cells(key: int, label: int | None, k: int) -> list[int]:
        sizes = Counter(
            cell for cell, row_label in cell_labels if label in (None, row_label)
        )
        selected = []
        for cell in sorted(
            sizes,
            key=lambda cell: np.linalg.norm(
                centroids.cells.centres[cell] - MATRIX[key]
            ),
        ):
            if (
                len(selected) < min_probes
                or sum(sizes[cell_id] for cell_id in selected)
                < scoped_probes.CANDIDATES_PER_RESULT * k
            ):
                selected.append(cell)
        return selected

    scopes = F.when(F.isnull("filter_label"), F.lit(label_stats.scopes)).otherwise(
        F.array("filter_label")
    )
    for select_cells in (
        scoped_probes._select_cells_by_broadcast,
        scoped_probes._select_cells_by_join,
    ):
        selected = select_cells(
            queries(spark, query_specs).withColumn("scopes", scopes),
            centroids,
            label_stats,
            min_probes,
        )
        assert collect_by_key(selected.select("number", "cells")) == dict(
            enumerate(expected_cells(*spec) for spec in query_specs)
        )


def test_cell_pruning_is_unchanged_when_label_counts_exceed_broadcast_limit(
    index, monkeypatch
):
    small = index.snapshot().label_census
    large = index.snapshot().label_census
    segments = (
        np.array([RARE, ABSENT, -(2**31)])[:, None] * small.cell_count
        + np.arange(small.cell_count)
    ).ravel()
    matching_cells = (
        index.snapshot()
        .vectors.filter(f"label IS NULL OR label = {RARE}")
        .select("centre_id")
        .distinct()
    )
    expected = sorted(cell for (cell,) in rows(matching_cells))
    assert small.occupied_cells(segments).tolist() == expected
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert large.sizes is None and large.occupied_cells(segments).tolist() == expected
    assert large.occupied_cells(segments[:0]).tolist() == []


def test_label_counts_track_changes_splits_and_rebuilds_without_affecting_old_snapshots(
    spark, workspace
):
    index = workspace.index()
    index.create(
        make_matrix_df(spark, MATRIX[:900]).withColumn("label", F.expr(LABEL_EXPR)),
        DIMENSION,
    )
    initial_snapshot = index.snapshot()
    dense_cluster = {1000 + i: MATRIX[5] + (i % 2) * MATRIX[i] / 50 for i in range(400)}
    feed = make_change_feed(
        spark, {0: None, 1: None, 2: None, 7: MATRIX[7]} | dense_cluster
    ).withColumn("label", F.lit(ABSENT))
    for operation in (
        lambda: index.apply_changes(feed),
        index.rebalance,
        index.rebuild,
    ):
        previous_version = index.snapshot().version
        operation()
        assert index.snapshot().version > previous_version
        assert_label_counts_match(index.snapshot())
    assert {*index.snapshot().label_census.scopes} ^ {
        *initial_snapshot.label_census.scopes
    } == {RARE, ABSENT}
    assert_label_counts_match(initial_snapshot)


def test_empty_index_returns_no_neighbors(spark, workspace):
    workspace.index().create(
        make_vector_df(spark, {}).withColumn("label", F.lit(1)), DIMENSION
    )
    snapshot = workspace.index().snapshot()
    assert search_neighbor_ids(
        spark, snapshot, [(1, 1, 5), (1, None, 5)], snapshot.probes()
    ) == {0: [], 1: []}
