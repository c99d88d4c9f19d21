from collections import defaultdict

import numpy as np
import pytest

from semblance.llm import jobs, one_bit_search
from semblance.llm.one_bit_codes import Block
from tests.llm.samples import read_column_by_id, make_dirty_df

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def lists(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        neighbours[query_id].append((vec_id, score))
        assert rank == len(neighbours[query_id])
    return neighbours


def recall(neighbours: dict, vectors: dict[int, list[float]], k: int) -> float:
    """Assert that each query has k sorted neighbours with exact scores, and return recall@k against brute force."""
    ids = np.array([*vectors])
    points = np.array([*vectors.values()], np.float32).astype(np.float64)
    hits = 0
    assert neighbours.keys() == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    for query_id, results in neighbours.items():
        scores = dict(zip(ids.tolist(), (points @ points[ids == query_id][0]).tolist()))
        del scores[query_id]
        assert len(dict(results)) == k and results == sorted(
            results, key=lambda result: (-result[1], result[0])
        )
        assert [score for _, score in results] == pytest.approx(
            [scores[vec_id] for vec_id, _ in results], rel=1e-12
        )
        hits += len(
            dict(results).keys()
            & sorted(scores, key=lambda vec_id: (-round(scores[vec_id], 12), vec_id))[
                :k
            ]
        )
    return hits / (k * len(neighbours))


def test_recall_across_blocks_of_uncentred_vectors_with_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(one_bit_search, "_BLOCK_ROWS", 100)
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(
            (3 + rng.normal(size=(3000, 24)) * rng.uniform(0.2, 3, (3000, 1))).tolist()
        )
    )
    vectors_df = spark.createDataFrame([*vectors.items()], VECTORS_SCHEMA)
    index_df = one_bit_search.build_index(vectors_df)
    block_sizes = [len(block.ids) // 8 for block in index_df.collect()]
    assert sum(block_sizes) == 3000 and max(block_sizes) <= 100
    assert (
        recall(
            lists(
                one_bit_search.search(
                    index_df, vectors_df.filter("vec_id % 20 = 0"), k=5
                )
            ),
            vectors,
            5,
        )
        >= 0.98
    )


def test_clustering_prunes_most_probes_despite_many_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(one_bit_search, "_BLOCK_ROWS", 200)
    monkeypatch.setattr(one_bit_search, "_PAGE_BYTES", 10_000)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(41, 32))[np.arange(6000) % 41] + 0.1 * rng.normal(
        size=(6000, 32)
    )
    points[4000:] = points[4000]
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    vectors_df = spark.createDataFrame([*vectors.items()], VECTORS_SCHEMA)
    index_df = one_bit_search.build_index(vectors_df)
    result_df, probe_count = one_bit_search.search_with_probe_count(
        index_df, vectors_df.filter("vec_id % 20 = 0"), 5, 2.5
    )
    assert (
        recall(lists(result_df), vectors, 5) >= 0.98
        and probe_count < 0.25 * 300 * index_df.count()
    )


def test_estimates_are_unbiased_with_calibrated_error_bounds(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4000, 48)).astype(np.float32)
    query = rng.normal(size=48)
    (block,) = one_bit_search.build_index(
        spark.createDataFrame([*enumerate(points.tolist())], VECTORS_SCHEMA)
    ).collect()
    assert len(block.codes) == 4000 * 256 // 8
    estimates, upper_bounds = (
        Block.of(block).estimates(query[None], num_stddevs)[:, 0]
        for num_stddevs in (0, 1)
    )
    z_scores = (estimates - points @ query) / (upper_bounds - estimates)
    assert abs(z_scores.mean()) < 0.1 and 0.85 < z_scores.std() < 1.15


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        *((vec_id, [1.0, 2.0]) for vec_id in range(50)),
    ]
    rows += [
        (-1, [-1.0, 0.0]),
        (60, [1.0, 1.0, 1.0]),
        (61, [2.0**100, 0.0, 0.0]),
        (62, [5.0]),
    ]
    vectors_df = make_dirty_df(spark.createDataFrame(rows, VECTORS_SCHEMA), "vec_id")
    neighbours = lists(
        one_bit_search.search(one_bit_search.build_index(vectors_df), vectors_df, k=3)
    )
    assert neighbours.keys() == {*range(-1, 50), 60, 61}
    assert neighbours[1] == [(0, 5), (2, 5), (3, 5)] and neighbours[49] == [
        (0, 5),
        (1, 5),
        (2, 5),
    ]
    assert neighbours[-1] == [(0, -1), (1, -1), (2, -1)] and neighbours[60] == [
        (61, 2.0**100)
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert (
        one_bit_search.search(one_bit_search.build_index(empty_df), empty_df).count()
        == 0
    )


def test_job_recall_against_brute_force(spark, data_dir):
    vectors = read_column_by_id(data_dir, "embeddings", "vec_id", "embedding")
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vector and np.isfinite(np.array(vector, float)).all() and any(vector)
    }
    assert (
        recall(lists(jobs.nearest_embeddings(spark, data_dir)), valid_vectors, 20)
        >= 0.98
    )
