"""Tests for distance lower bounds from changed vectors to each index cell, and the shuffle cost of computing them."""

import numpy as np
import pytest

from semblance.neighbors import clustering
from semblance.neighbors.cells import Cells
from semblance.neighbors.clustering import Centres
from semblance.neighbors.reach import cell_lower_bounds
from semblance.session import ship_package
from tests.helpers import make_matrix_df, capture_io_metrics


def test_lower_bounds_for_few_centroids_match_join_plan_without_shuffle(
    spark, tmp_path, monkeypatch
):
    ship_package(spark)
    rng = np.random.default_rng(0)
    cells = Cells(rng.normal(size=(200, 16)).astype("f4").astype("f8"))
    points = (
        make_matrix_df(spark, rng.normal(1, 0.3, (3000, 16)).astype("f4"))
        .toDF("id", "vector")
        .checkpoint()
    )
    with capture_io_metrics(spark, tmp_path) as io_metrics:
        lower_bounds = cell_lower_bounds(points, Centres.of(spark, cells))
    assert io_metrics["shuffled_bytes"] == 0 and 0 == lower_bounds.min() < np.median(
        lower_bounds
    )
    assert (
        cell_lower_bounds(points.filter("id < 0"), Centres.of(spark, cells)).tolist()
        == [np.inf] * 200
    )

    monkeypatch.setattr(clustering, "CENTRE_BYTES", 64 * 16 * 8)
    assert lower_bounds == pytest.approx(
        cell_lower_bounds(points, Centres.of(spark, cells)), abs=1e-12
    )
