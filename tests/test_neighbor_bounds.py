"""Per-task memory and shuffle size of the nearest-neighbour join stay bounded as queries probe more cells."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from semblance.functions.arrow import to_lists, to_pairs
from semblance.neighbors import join
from semblance.neighbors.block import Block, Matches
from semblance.neighbors.join import ChosenCells, Limits, nearest_neighbors
from semblance.neighbors.metrics import Euclidean
from semblance.neighbors.tiles import Placement
from semblance.neighbors.visits import Visits
from tests import brute_force
from tests.helpers import assert_same_rows, make_matrix_df, rows, capture_io_metrics


def measure_peak_memory[T](func: Callable[[], T]) -> tuple[T, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_exhaustive_probes(n_queries: int, n_cells: int, n_scopes: int) -> pa.Table:
    counts = {"cells": n_cells, "scopes": n_scopes}
    return pa.table(
        {
            name: to_lists(np.tile(np.arange(n, dtype="i4"), (n_queries, 1)))
            for name, n in counts.items()
        }
    )


def test_routing_memory_is_bounded_when_queries_probe_many_segments():
    placement = Placement(np.full(5000, 10), block_rows=10_000)
    queries = make_exhaustive_probes(1500, 500, 10)
    blocks, peak_bytes = measure_peak_memory(lambda: placement.blocks_of(queries, 500))
    assert blocks.to_pylist() == [[0, 1, 2, 3, 4]] * 1500
    assert peak_bytes < 100e6


def test_block_search_does_not_materialize_cell_scope_cross_product():
    vectors = np.arange(1000, dtype="f4")[:, None]
    k = np.ones(1000, int)
    queries = make_exhaustive_probes(1000, 200, 100)
    block = Block(np.arange(1000), vectors, np.arange(1000) // 10 * 199, Euclidean(), 0)

    def search() -> Matches:
        visits = Visits(to_pairs(queries["cells"]), to_pairs(queries["scopes"]), 200, k)
        return block.search(vectors, k, visits, Matches().radius(k))

    matches, peak_bytes = measure_peak_memory(search)
    assert matches.neighbor_id.tolist() == [*range(1000)] and peak_bytes < 30e6


@pytest.mark.parametrize("asking", [60, 1200])
def test_shuffle_size_is_bounded_when_every_query_probes_every_block(
    spark, tmp_path, asking
):
    matrix = np.random.default_rng(0).normal(size=(1200, 256)).astype("f4")
    corpus = make_matrix_df(spark, matrix).toDF("neighbor_id", "vector")
    queries = corpus.selectExpr("neighbor_id AS image_id", "vector", "3 AS k").filter(
        f"image_id < {asking}"
    )
    with capture_io_metrics(spark, tmp_path) as io_metrics:
        actual = rows(
            nearest_neighbors(
                queries,
                corpus,
                limits=Limits(0, 0, 60 * 1024, cell_rows=20),
                as_rows=True,
            )
        )
    expected = brute_force.nearest(
        dict(enumerate(matrix[:asking])), dict(enumerate(matrix)), 3
    )
    assert_same_rows(actual, brute_force.to_ranked_rows(expected))
    assert io_metrics["shuffled_bytes"] < 7 * matrix.nbytes


def test_corpus_larger_than_one_block_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(
        join, "_broadcast_corpus", lambda *_: pytest.fail("the corpus was broadcast")
    )
    corpus = spark.range(40_000).selectExpr(
        "id AS neighbor_id", "array_repeat(float(id), 256) AS vector"
    )
    queries = corpus.filter("neighbor_id < 100").selectExpr(
        "neighbor_id AS image_id", "vector", "1 AS k"
    )
    assert_same_rows(
        nearest_neighbors(queries, corpus, as_rows=True),
        [(n, 1, n, 0.0) for n in range(100)],
    )


def test_probe_lists_are_pruned_per_block_before_shuffle(spark, tmp_path):
    matrix = np.random.default_rng(0).normal(size=(2000, 4)).astype("f4")
    corpus = (
        make_matrix_df(spark, matrix)
        .toDF("neighbor_id", "vector")
        .selectExpr("*", "int(neighbor_id) AS cell")
    )
    all_cells = "sort_array(transform(sequence(0, 1999), cell -> struct(hash(cell, neighbor_id), cell AS cell))).cell"
    queries = corpus.filter("cell < 200").selectExpr(
        "neighbor_id AS id", "vector", "3 AS k", f"{all_cells} AS cells"
    )
    with capture_io_metrics(spark, tmp_path) as io_metrics:
        actual = rows(
            nearest_neighbors(
                queries,
                corpus,
                Euclidean(),
                ChosenCells(2000),
                Limits(0, 0, 3200),
                True,
            )
        )
    expected = brute_force.nearest(
        dict(enumerate(matrix[:200])), dict(enumerate(matrix)), 3
    )
    assert_same_rows(actual, brute_force.to_ranked_rows(expected))
    assert io_metrics["shuffled_bytes"] < 2 * (200 * 2000 * 4)
