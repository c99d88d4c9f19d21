"""Tests for the recall and cost of approximate nearest-neighbor search over a full table."""

import numpy as np
import pytest
from semblance.operators.recommend import approximate_lists
from semblance.session import ship_package
from tests import brute_force
from tests.helpers import rows, make_vector_df


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def recall(graph, matrix: np.ndarray) -> float:
    """Return recall@5 over the first 400 rows."""
    exact = brute_force.nearest(
        dict(enumerate(matrix[:400])), dict(enumerate(matrix)), 5, others_only=True
    )
    edges = rows(graph.links.filter("id < 400").select("id", "distance"))
    return sum(distance <= exact[key][-1][0] + 1e-9 for key, distance in edges) / (
        5 * 400
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_table_smaller_than_k_returns_all_other_rows(spark, count):
    neighbor_lists = approximate_lists(
        make_vector_df(spark, {i: [i] for i in range(count)})
    )
    assert [len(neighbors) for _, neighbors in rows(neighbor_lists)] == [
        count - 1
    ] * count
