"""Every nearest-neighbour join strategy matches the brute-force reference, including tie-breaking."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from semblance.functions.arrow import to_matrix
from semblance.neighbors import block, clustering, regions
from semblance.neighbors.block import Block, Matches
from semblance.neighbors.cells import Cells
from semblance.neighbors.clustering import (
    Centres,
    ConvergenceError,
    fit_centres,
    nearest_cell,
    seed_centres,
)
from semblance.neighbors.join import Limits, Probing, nearest_neighbors, rank_neighbors
from semblance.neighbors.kmeans import cluster_points, in_spatial_order
from semblance.neighbors.metrics import Cosine, Euclidean
from semblance.neighbors.probes import Probes, assign_cells, find_neighbors
from semblance.neighbors.reach import make_range_probing
from semblance.neighbors.sketch import Sketch
from semblance.neighbors.tiles import Placement
from semblance.operators import joins
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_clustered_vectors,
    final_plan,
    collect_by_key,
    make_matrix_df,
    make_vector_df,
)

PLANS = {
    "broadcast corpus": Limits(query_broadcast_bytes=0, cell_rows=20),
    "broadcast queries": Limits(corpus_broadcast_bytes=0),
    "shuffle": Limits(
        corpus_broadcast_bytes=0,
        query_broadcast_bytes=0,
        block_bytes=150 * 4 * 6,
        cell_rows=20,
    ),
}


def make_edge_case_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate clusters on an integer grid to force ties. A third are duplicates; some are zero, huge or tiny."""
    vectors = (
        rng.integers(-8, 9, (5, 6))[rng.integers(5, size=count)]
        + rng.integers(-2, 3, (count, 6))
    ).astype("f4")
    vectors[::3] = vectors[0]
    vectors[1:14:3] *= np.float32([0, 0, 2.0**100, 2.0**-120, 4])[
        : len(vectors[1:14:3]), None
    ]
    return vectors


def collect_neighbor_lists(df) -> dict:
    return {
        key: [tuple(entry.values()) for entry in entries]
        for key, entries in collect_by_key(df).items()
    }


@pytest.fixture(scope="module")
def vectors() -> dict:
    rng = np.random.default_rng(1)
    return dict(
        zip(
            (rng.permutation(600) * 2**33 - 2**40).tolist(),
            make_edge_case_vectors(rng, 600),
        )
    )


@pytest.mark.parametrize("plan", PLANS)
def test_euclidean_search_with_per_query_scopes_and_k(spark, vectors, plan):
    scope = {
        image_id: (-7, 0, 0, 2**31 - 1)[n % 4] for n, image_id in enumerate(vectors)
    }
    query_params = [(1, [0]), (5, [-7, 0, 2**31 - 1]), (30, [-7]), (3, []), (2, [99])]
    queries = [
        (n, vector.tolist(), *query_params[n % 5])
        for n, vector in enumerate(vectors.values())
    ]
    result_df = nearest_neighbors(
        spark.createDataFrame(
            queries, "number int, vector array<float>, k int, scopes array<int>"
        ),
        spark.createDataFrame(
            [(i, vectors[i].tolist(), scope[i]) for i in vectors],
            "neighbor_id bigint, vector array<float>, scope int",
        ),
        limits=PLANS[plan],
    )
    expected = {}
    for query_id, vector, k, scopes in queries:
        expected |= brute_force.nearest(
            {query_id: vector},
            {i: vectors[i] for i in vectors if scope[i] in scopes},
            k,
        )
    actual = collect_neighbor_lists(result_df)
    assert actual.keys() == expected.keys()
    assert_same_rows(
        brute_force.to_ranked_rows(actual), brute_force.to_ranked_rows(expected)
    )


@pytest.mark.parametrize("plan", PLANS)
def test_cosine_search_is_scale_invariant_and_avoids_cross_join(spark, plan):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(600, 6)).astype("f4")
    matrix[::3], matrix[1], matrix[4] = matrix[0], 0, 0
    scaled_df = make_vector_df(
        spark,
        dict(enumerate(matrix * 2.0 ** rng.choice([0, 0, 0, 0, 0, -90, 90], (600, 1)))),
    )
    queries = scaled_df.selectExpr("image_id", "embedding AS vector", "4 AS k")
    result_df = nearest_neighbors(
        queries, scaled_df.toDF("neighbor_id", "vector"), Cosine(), limits=PLANS[plan]
    )
    expected = brute_force.nearest(
        dict(enumerate(matrix)),
        dict(enumerate(matrix)),
        4,
        cosine=True,
        zero_below=1e-12,
    )
    assert_same_rows(
        brute_force.to_ranked_rows(collect_neighbor_lists(result_df)),
        brute_force.to_ranked_rows(expected),
    )
    assert not any(
        node in final_plan(result_df) for node in ("Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("plan", PLANS)
def test_reduced_probe_radius_returns_k_neighbors_within_approximation_factor(
    spark, vectors, plan
):
    corpus = make_vector_df(spark, vectors).toDF("neighbor_id", "vector")
    cells = fit_centres(corpus, (len(vectors), 6), 40, 0, assign_cells).cells
    queries = corpus.selectExpr("neighbor_id AS image_id", "vector", "25 AS k")
    indexed_df = corpus.withColumn("cell", nearest_cell(spark, cells, "vector"))
    actual = collect_neighbor_lists(
        nearest_neighbors(
            queries, indexed_df, probing=Probing(cells, 0.25), limits=PLANS[plan]
        )
    )
    for image_id, exact in brute_force.nearest(vectors, vectors, 25).items():
        assert (
            len(actual[image_id]) == 25 and actual[image_id][-1][0] <= 4 * exact[-1][0]
        )


@pytest.mark.parametrize("as_rows", [False, True])
def test_search_expands_when_probed_cells_have_fewer_than_k_rows(spark, as_rows):
    corpus = make_vector_df(spark, {i: [i**2] for i in range(40)}).toDF(
        "neighbor_id", "vector"
    )
    centroids = fit_centres(corpus, (40, 1), 10, 0, assign_cells)
    queries = spark.createDataFrame(
        [(k, [0.0], k) for k in (1, 30, 50)], "number int, vector array<float>, k int"
    )
    result_df = find_neighbors(
        queries,
        assign_cells(corpus, centroids, "cell"),
        Probes(centroids, 1),
        as_rows=as_rows,
    )
    expected = [
        (k, rank + 1, rank, float(rank**2))
        for k in (1, 30, 50)
        for rank in range(min(k, 40))
    ]
    assert_same_rows(result_df if as_rows else rank_neighbors(result_df), expected)


def test_k_larger_than_corpus_returns_rows_without_collect_list(spark, vectors):
    corpus = make_vector_df(spark, vectors).toDF("neighbor_id", "vector")
    query = [1.0] * 6
    queries = spark.createDataFrame(
        [(k, query, k) for k in (2, 2**31 - 1)],
        "number int, vector array<float>, k int",
    )
    result_df = nearest_neighbors(
        queries, corpus, limits=PLANS["shuffle"], as_rows=True
    )
    expected = brute_force.nearest({2: query}, vectors, 2) | brute_force.nearest(
        {2**31 - 1: query}, vectors, 600
    )
    assert_same_rows(result_df, brute_force.to_ranked_rows(expected))
    assert "collect_list" not in final_plan(result_df)


def test_to_matrix_rejects_ragged_rows():
    with pytest.raises(ValueError, match="equally long"):
        to_matrix(pa.array([[1.0], [2.0, 3.0, 4.0]]))


def test_empty_corpus_or_queries_return_no_neighbors(spark):
    df = make_vector_df(spark, {1: [1.0]})
    queries = df.selectExpr("image_id", "embedding AS vector", "3 AS k")
    corpus = df.toDF("neighbor_id", "vector")
    assert collect_by_key(nearest_neighbors(queries, corpus.limit(0))) == {1: []}
    assert collect_by_key(nearest_neighbors(queries.limit(0), corpus)) == {}


def test_rejects_queries_with_mismatched_dimensions(spark):
    ragged_df = make_vector_df(spark, {1: [1.0], 2: [1.0, 2.0, 3.0]})
    with pytest.raises(ValueError, match="equally long"):
        nearest_neighbors(
            ragged_df.selectExpr("embedding AS vector", "1 AS k"),
            ragged_df.toDF("neighbor_id", "vector"),
        )


def search_block(
    corpus: np.ndarray, queries: np.ndarray, k: int, metric=Euclidean()
) -> list[tuple]:
    query_ids = np.arange(len(queries))
    k_per_query = np.full(len(queries), k)
    corpus_block = Block(
        np.arange(len(corpus)), corpus, np.zeros(len(corpus), int), metric, len(queries)
    )
    matches = corpus_block.search(
        queries, k_per_query, (query_ids, 0 * query_ids), Matches().radius(k_per_query)
    )
    return list(zip(matches.query.tolist(), matches.neighbor_id.tolist()))


def brute_force_search(
    corpus: np.ndarray, queries: np.ndarray, k: int, **options
) -> list[tuple]:
    neighbors = brute_force.nearest(
        dict(enumerate(queries)), dict(enumerate(corpus)), k, **options
    )
    return [
        (query_id, image_id)
        for query_id, _, image_id, _ in brute_force.to_ranked_rows(neighbors)
    ]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(1, 400),
    st.integers(1, 12),
    st.integers(-100, 100),
    st.integers(-24, 0),
)
def test_float32_search_matches_brute_force(seed, count, k, magnitude, spread):
    rng = np.random.default_rng(seed)
    blobs = rng.normal(size=(3, 40))[
        rng.integers(3, size=count + 20)
    ] + 2.0**spread * rng.normal(size=(count + 20, 40))
    queries, corpus = np.split((blobs * 2.0**magnitude).astype("f4"), [20])
    assert search_block(corpus, queries, k) == brute_force_search(corpus, queries, k)


@pytest.mark.parametrize("magnitude", [-80, 0, 60])
def test_sketch_prunes_most_pairs_without_false_negatives(magnitude):
    rng = np.random.default_rng(6)
    points = (
        (rng.normal(size=(9000, 5)) @ rng.normal(size=(5, 64)) + 3) * 2.0**magnitude
    ).astype("f4")
    distances = np.array(
        [np.square(points.astype("f8") - point).sum(axis=1) for point in points[:200]]
    )
    thresholds = np.sort(distances, axis=1)[:, 5]
    sketch = Sketch.fit(points)
    is_pruned = sketch.probes(points[:200], thresholds) @ sketch.rows.T > 0
    assert not (is_pruned & (distances <= thresholds[:, None])).any()
    assert magnitude or is_pruned.mean() > 0.99


def test_search_with_sketch_pruning_returns_exact_neighbors(spark):
    rng = np.random.default_rng(7)
    matrix = (rng.integers(-9, 10, (12_000, 5)) @ rng.integers(-3, 4, (5, 48))).astype(
        "f4"
    )
    corpus = spark.createDataFrame(
        pa.table({"neighbor_id": range(len(matrix)), "vector": list(matrix)})
    )
    actual = collect_neighbor_lists(
        nearest_neighbors(
            corpus.selectExpr("neighbor_id AS image_id", "vector", "6 AS k"), corpus
        )
    )
    expected = brute_force.nearest(
        dict(enumerate(matrix[:500])), dict(enumerate(matrix)), 6
    )
    assert {image_id: actual[image_id] for image_id in expected} == expected


def test_block_search_refines_candidates_in_batches(monkeypatch):
    monkeypatch.setattr(block, "_HELD_CANDIDATES", 10)
    monkeypatch.setattr(block, "_PRODUCT_COLUMNS", 70)
    corpus = make_edge_case_vectors(np.random.default_rng(3), 500)
    assert search_block(corpus, corpus[:50], 6) == brute_force_search(
        corpus, corpus[:50], 6
    )


def test_distances_below_noise_floor_break_ties_by_id():
    corpus = np.float32([[1, 9e-6], [1, 2e-5], [1, 5e-6], [1, 0]])
    assert search_block(corpus, corpus[3:], 2, Euclidean(1e-5)) == [(0, 0), (0, 2)]


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 30), st.booleans())
def test_cells_within_radius_are_never_pruned(seed, n_cells, with_margins):
    rng = np.random.default_rng(seed)
    points = make_edge_case_vectors(rng, 150)
    cells = Cells(points[rng.permutation(150)[:n_cells]].astype("f8"))
    assignments = cells.nearest(points)
    cells = Cells(
        cells.centres,
        cells.measure_margins(points, assignments) if with_margins else None,
    )
    distances = np.linalg.norm(points[:, None].astype("f8") - points, axis=2)
    radius = np.sort(distances, axis=1)[:, 5]
    probed_pairs = set(
        zip(*cells.within(points, radius, (np.empty(0, int), np.empty(0, int))))
    )
    assert {
        (query, assignments[row])
        for query, row in zip(*np.nonzero(distances <= radius[:, None]))
    } <= probed_pairs


def test_distant_cells_are_pruned():
    rng = np.random.default_rng(4)
    centroids = 100 * rng.normal(size=(10, 6))
    points = (np.repeat(centroids, 20, axis=0) + rng.normal(size=(200, 6))).astype("f4")
    probed_pairs = Cells(centroids).around(points, 0.1)
    assert (
        len(probed_pairs[0]) == 200
        and len(Cells(centroids).within(points, np.full(200, 5.0), probed_pairs)[0])
        == 0
    )


def test_block_sizes_are_bounded_and_probes_route_to_all_blocks_of_a_segment():
    sizes = np.array([3, 0, 4, 35, 0, 2, 9, 10, 1])
    placement = Placement(sizes, block_rows=10)
    rows_per_block = np.zeros(placement.total)
    for segment in np.flatnonzero(sizes):
        _, blocks = placement.route((np.array([0]), np.array([segment])))
        rows_per_block[blocks] += sizes[segment] / len(blocks)
    assert rows_per_block.tolist() == [7, 8.75, 8.75, 8.75, 8.75, 2, 9, 10, 1]


def test_centroids_in_same_cluster_get_consecutive_ids():
    rng = np.random.default_rng(9)
    clusters = Cells(100 * rng.normal(size=(6, 12)))
    centroids = clusters.centres[rng.integers(6, size=120)] + rng.normal(size=(120, 12))
    ordered = in_spatial_order(Cells(centroids)).centres
    assert sorted(ordered.tolist()) == sorted(centroids.tolist())
    assert np.count_nonzero(np.diff(clusters.nearest(ordered))) == 5


def test_outliers_do_not_cause_empty_cells():
    rng = np.random.default_rng(8)
    points = (
        rng.normal(size=(2000, 16))
        + 3 * rng.normal(size=(10, 16))[rng.integers(10, size=2000)]
    ).astype("f4")
    points[::20] *= 1000
    cells, _ = cluster_points(points, 45, np.ones(len(points)))
    assert len(set(cells.nearest(points))) == 45


def test_centroids_converge_on_full_table_regardless_of_partitioning(spark):
    matrix = np.random.default_rng(5).normal(size=(3000, 4)).astype("f4")
    df = (
        make_vector_df(spark, dict(enumerate(matrix)))
        .selectExpr("embedding AS vector")
        .checkpoint()
    )
    fits = [
        fit_centres(df.repartition(n), matrix.shape, 4, 1, assign_cells, tolerance=0.02)
        for n in (1, 7)
    ]
    assignments = [centroids.cells.nearest(matrix) for centroids in fits]
    assert (assignments[0] == assignments[1]).all()
    assert (
        brute_force.nearest_centroid_accuracy(assignments[0], matrix.astype("f8"))
        >= 0.98
    )


def test_default_fit_updates_centroids_with_unsampled_rows(spark):
    df = spark.range(5000).selectExpr("array(float(id * id)) AS vector")
    centroids = fit_centres(df, (5000, 1), 1, 0, assign_cells)
    assert centroids.cells.centres[0, 0] == pytest.approx(np.mean(np.arange(5000) ** 2))


def test_fit_handles_cell_count_above_task_and_broadcast_limits(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_REGION_ROWS", 500)
    monkeypatch.setattr(clustering, "CENTRE_BYTES", 10 * 8 * 2)
    matrix = np.random.default_rng(10).normal(size=(2000, 2)).astype("f4")
    df = make_matrix_df(spark, matrix).toDF("image_id", "vector")
    centroids = fit_centres(
        df,
        matrix.shape,
        60,
        0,
        assign_cells,
        tolerance=0,
        max_passes=1,
        accept_unsettled=True,
    )
    assert centroids.cells is None
    centroid_matrix = np.array(
        [centroid for _, centroid in sorted(collect_by_key(centroids.table).items())]
    )
    assignments = collect_by_key(assign_cells(df, centroids, "cell").drop("vector"))
    assert (
        assignments == dict(enumerate(Cells(centroid_matrix).nearest(matrix)))
        and len({*assignments.values()}) == 60
    )


def test_fit_raises_when_centroids_do_not_converge(spark):
    df = make_matrix_df(spark, make_clustered_vectors(2000, 2)).toDF(
        "image_id", "vector"
    )
    with pytest.raises(ConvergenceError):
        fit_centres(df, (2000, 2), 5, 0, assign_cells, tolerance=0, max_passes=2)


def test_centroids_seeded_across_tasks_are_in_spatial_order(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_REGION_ROWS", 400)
    rng = np.random.default_rng(9)
    clusters = Cells(100 * rng.normal(size=(6, 12)))
    matrix = clusters.centres[rng.integers(6, size=3000)] + rng.normal(size=(3000, 12))
    seeds = seed_centres(
        make_matrix_df(spark, matrix).toDF("image_id", "vector"), matrix.shape, 60, 0
    ).centres.cells
    assert (
        len(set(seeds.nearest(matrix))) == 60
        and np.count_nonzero(np.diff(clusters.nearest(seeds.centres))) == 5
    )


def test_fit_reseeds_empty_cells_near_large_cells(spark, monkeypatch):
    bad_seeds = Centres.of(
        spark, Cells(np.array([[-1e6], [-1e5], [100.0], [990.0], [1e5]]))
    )
    monkeypatch.setattr(
        clustering, "seed_centres", lambda *_: clustering.Seeds(bad_seeds, 1.0)
    )
    df = spark.range(1000).selectExpr("array(float(id)) AS vector")
    cells = fit_centres(df, (1000, 1), 5, 0, assign_cells).cells
    sizes = np.bincount(cells.nearest(np.arange(1000.0)[:, None]), minlength=5)
    assert (
        sizes.min() > 50
        and sizes.max() < 400
        and cells.centres[:2].max() < cells.centres[3:].min()
    )


def test_region_sizes_are_bounded_for_duplicates_and_outliers_with_or_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(regions, "_ROUTED_AT_ONCE", 300)
    df = make_matrix_df(spark, make_edge_case_vectors(np.random.default_rng(0), 1500))
    points = df.selectExpr(
        "xxhash64(image_id) AS key", "'' AS region", "embedding AS vector"
    )
    results = []
    for threshold in (joins.BROADCAST_BYTES, 0):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", threshold)
        results.append(
            collect_by_key(
                regions.split_into_regions(points, 200, 6).select("key", "region")
            )
        )
    assert results[0] == results[1] and len(results[0]) == 1500
    assert np.unique([*results[0].values()], return_counts=True)[1].max() <= 200


def test_range_probing_results_are_unchanged_when_centroids_exceed_broadcast_limit(
    spark, monkeypatch
):
    matrix = make_clustered_vectors(1500, 8)
    corpus = make_matrix_df(spark, matrix).toDF("neighbor_id", "vector")
    centroids = fit_centres(corpus, matrix.shape, 40, 0, assign_cells)
    indexed_df = assign_cells(corpus, centroids, "cell").checkpoint()
    queries = corpus.selectExpr("neighbor_id AS image_id", "vector", "6 AS k")
    expected = collect_neighbor_lists(
        nearest_neighbors(
            queries, indexed_df, probing=make_range_probing(centroids, 0.1)
        )
    )
    monkeypatch.setattr(clustering, "CENTRE_BYTES", 15 * 8 * 8)
    join_probing = make_range_probing(Centres(centroids.table, 40, 8), 0.1)
    assert not isinstance(join_probing, Probing) and expected != collect_neighbor_lists(
        nearest_neighbors(queries, corpus)
    )
    assert (
        collect_neighbor_lists(
            nearest_neighbors(queries, indexed_df, probing=join_probing)
        )
        == expected
    )
