"""Tests that streams neither lose nor duplicate data when they fail after writing a batch and are restarted."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from semblance.broadcasts import share
from semblance.cli import main
from semblance.model.weights import latest_weights
from semblance.neighbors import join
from semblance.operators.recommend import recommended_ids
from semblance.sources.dataset import SCHEMAS, Dataset
from semblance.streaming import catalogue, ingest, runner, serving
from tests import brute_force
from tests.helpers import (
    assert_same_vectors,
    final_plan,
    collect_by_key,
    rows,
    make_vector_df,
)


@pytest.fixture
def data(spark, awkward) -> Dataset:
    return Dataset(spark, awkward.folder)


@pytest.fixture
def run_with_crash(data, workspace, tmp_path, monkeypatch):
    """Stream a table in two micro-batches. The second is processed, fails before its commit, and is replayed."""
    processed_batch_ids = []

    def start_with_crash(stream, checkpoint, handle, *options):
        def process_then_crash(batch_df, batch_id):
            assert (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            handle(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise RuntimeError("power cut")

        return runner.start(stream, checkpoint, process_then_crash, *options)

    def run(table_name, start_query):
        source_table = pq.read_table(f"{data.folder}/{table_name}.parquet")
        for offset in (0, 1):
            pq.write_to_dataset(
                source_table.take([*range(offset, len(source_table), 2)]),
                tmp_path / "inbox",
            )
        stream = runner.read_landing_stream(
            data.spark, str(tmp_path / "inbox"), table_name, max_bytes_per_batch=1
        )
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_query(stream).awaitTermination()
        start_query(stream).awaitTermination()
        assert processed_batch_ids == [0, 1, 1]

    for module in (catalogue, ingest, serving):
        monkeypatch.setattr(module, "start", start_with_crash)
    return run


def test_requests_are_answered_exactly_once(
    spark, awkward, data, workspace, run_with_crash
):
    workspace.index().create(data.vectors())
    recommender = serving.make_live_index_recommender(workspace)
    run_with_crash(
        "recommend_requests",
        lambda stream: serving.answer_requests(stream, recommender, workspace),
    )
    expected_keys = {pair for pair in awkward.asked if pair[1] in awkward.corpus}
    assert (
        collect_by_key(workspace.table(serving.ANSWERS).read(), 2).keys()
        == expected_keys
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_requests_are_counted_exactly_once(awkward, data, workspace, run_with_crash):
    run_with_crash(
        "recommend_requests",
        lambda stream: serving.count_outcomes(stream, data.vectors(), workspace),
    )
    request_ids = {row["request_id"] for row in awkward.table("recommend_requests")}
    assert sum(
        collect_by_key(workspace.table(serving.OUTCOMES).read(), 3).values()
    ) == len(request_ids)


def test_searches_are_answered_exactly_once_without_reclustering(
    awkward, data, workspace, run_with_crash, monkeypatch
):
    workspace.index().create(data.labelled_vectors())
    monkeypatch.setattr(join, "_HANDFUL", 0)
    for function_name in ("seed_centres", "cluster_points"):
        monkeypatch.delattr(join, function_name)
    run_with_crash(
        "search_requests", lambda stream: serving.answer_searches(stream, workspace)
    )
    assert len(collect_by_key(workspace.table(serving.RESPONSES).read())) == len(
        awkward.table("search_requests")
    )


def test_changes_are_applied_and_quarantined_exactly_once(
    awkward, data, workspace, run_with_crash
):
    workspace.index().create(data.vectors())
    run_with_crash(
        "embedding_changes", lambda stream: ingest.sync_index(stream, workspace)
    )
    assert (
        collect_by_key(
            workspace.index().snapshot().vectors.select("image_id", "embedding")
        )
        == awkward.changed_corpus
    )
    invalid_changes = [
        (row["image_id"], row["commit_version"])
        for row in awkward.table("embedding_changes")
        if row["change_type"] in ("insert", "update_postimage")
        and not brute_force.is_valid_vector(row["embedding"])
    ]
    quarantined_df = (
        workspace.table("quarantined_changes")
        .read()
        .select("image_id", "commit_version")
    )
    assert invalid_changes and sorted(rows(quarantined_df)) == sorted(invalid_changes)


def test_deliveries_are_loaded_and_reported_exactly_once(
    awkward, data, workspace, run_with_crash
):
    landing_dir = data.unpack("idx_files", workspace.path("landing"))
    run_with_crash(
        "idx_manifest",
        lambda stream: ingest.ingest_deliveries(stream, landing_dir, workspace),
    )
    validation_results, expected_images = awkward.deliveries
    assert (
        collect_by_key(ingest.get_or_create_image_table(workspace).read(), 2)
        == expected_images
    )
    rejected_df = (
        workspace.table("rejected_deliveries").read().select("entry_id", "status")
    )
    assert collect_by_key(rejected_df) == {
        entry_id: status
        for entry_id, _, status, *_ in validation_results
        if status != "ok"
    }


def test_deliveries_update_index_and_recommendations_end_to_end(
    awkward, data, workspace, run_with_crash
):
    landing_dir = data.unpack("idx_files", workspace.path("landing"))
    _, weights = latest_weights(data.table("model_weights"))
    run_with_crash(
        "idx_manifest",
        lambda stream: catalogue.keep_current(stream, landing_dir, weights, workspace),
    )
    train_images = {
        key[1]: pixels
        for key, (*_, pixels) in awkward.deliveries[1].items()
        if key[0] == "train"
    }
    indexed_vectors = collect_by_key(
        workspace.index().snapshot().vectors.select("image_id", "embedding")
    )
    assert_same_vectors(
        indexed_vectors, brute_force.embed_all(awkward.latest_model, train_images)
    )
    neighbors = brute_force.nearest(
        indexed_vectors, indexed_vectors, 5, others_only=True, zero_below=1e-5
    )
    assert collect_by_key(
        recommended_ids(workspace.recommendation_table().read())
    ) == brute_force.to_id_lists(neighbors)


def test_requests_are_answered_from_precomputed_recommendations(
    awkward, data, workspace, run_with_crash
):
    workspace.recommendation_table().compute(data.vectors())
    recommender = serving.make_precomputed_recommender(workspace)
    run_with_crash(
        "recommend_requests",
        lambda stream: serving.answer_requests(stream, recommender, workspace),
    )
    neighbor_ids = brute_force.to_id_lists(
        brute_force.nearest(awkward.corpus, awkward.corpus, 5, others_only=True)
    )
    responses = collect_by_key(
        workspace.table(serving.ANSWERS).read().drop("index_version", "model_version"),
        2,
    )
    assert responses == {
        pair: neighbor_ids[pair[1]] for pair in awkward.asked if pair[1] in neighbor_ids
    }


def test_png_files_are_embedded_and_reported_exactly_once(
    awkward, data, workspace, run_with_crash
):
    _, weights = latest_weights(data.table("model_weights"))
    run_with_crash(
        "png_files", lambda stream: ingest.embed_pictures(stream, weights, workspace)
    )
    assert_same_vectors(
        collect_by_key(workspace.vector_table().read().drop("last_version")),
        awkward.embedded_files("train"),
    )
    keys_by_path = {
        path: brute_force.parse_image_key(path) for path in awkward.files("png_files")
    }
    invalid_paths = {
        path for path, key in keys_by_path.items() if not awkward.decoded_files.get(key)
    }
    assert (
        collect_by_key(workspace.table("rejected_files").read()).keys() == invalid_paths
    )


def land_requests(
    spark, landing_dir: str, requests: list[tuple[int, datetime, list[int] | None]]
) -> None:
    """Append synthetic requests to the landing directory. An ID list of None produces a malformed JSON body."""

    def build_body(image_ids: list[int] | None) -> str:
        return (
            "{"
            if image_ids is None
            else json.dumps(
                {
                    "dataframe_records": [
                        {"image_id": image_id} for image_id in image_ids
                    ]
                }
            )
        )

    request_rows = [
        (request_id, ts, ts, None, build_body(image_ids))
        for request_id, ts, image_ids in requests
    ]
    spark.createDataFrame(request_rows, SCHEMAS["recommend_requests"]).coalesce(
        1
    ).write.mode("append").parquet(landing_dir)


def test_recommendations_are_computed_on_demand_and_cached_per_index_version(
    spark, workspace, tmp_path
):
    landing_dir = str(tmp_path / "inbox")
    index = workspace.index()
    request_time = datetime(2025, 3, 3, 12)
    index.create(
        make_vector_df(spark, {image_id: [image_id] for image_id in range(30)}),
        dimension=1,
    )
    for request_id, (image_ids, cached_ids) in enumerate(
        [([1, 2, 99], {1, 2}), ([2, 3], {1, 2, 3}), ([2], {2})]
    ):
        if request_id == 2:
            change_feed_schema = "image_id bigint, embedding array<float>, change_type string, commit_version bigint"
            index.apply_changes(
                spark.createDataFrame([(1, [1.0], "delete", 1)], change_feed_schema)
            )
        land_requests(spark, landing_dir, [(request_id, request_time, image_ids)])
        main(
            [
                "stream",
                "requests",
                "--inbox",
                landing_dir,
                "--workspace",
                workspace.folder,
            ]
        )
        assert (
            collect_by_key(workspace.table(serving.LISTS).read()).keys() == cached_ids
        )
    responses = collect_by_key(
        workspace.table(serving.ANSWERS).read().drop("model_version"), 2
    )
    assert responses[0, 2] == responses[1, 2] == ([1, 3, 0, 4, 5], 1) and responses[
        2, 2
    ] == ([3, 0, 4, 5, 6], 2)


def test_cache_lookup_returns_only_requested_ids_without_shuffle(
    spark, workspace, request
):
    workspace.index().create(
        make_vector_df(spark, {image_id: [image_id] for image_id in range(30)}),
        dimension=1,
    )
    recommender = serving.make_live_index_recommender(workspace)
    recommender(spark.range(20).toDF("image_id"))
    recommendations_df = recommender(spark.range(19, 21).toDF("image_id"))
    assert (
        collect_by_key(recommendations_df).keys() == {19, 20}
        and workspace.table(serving.LISTS).read().count() == 21
    )
    assert (
        "hashpartitioning" in final_plan(recommendations_df)
    ) == request.config.getoption("--large-plans")


def test_late_and_duplicate_requests_are_counted_once_by_event_hour(
    spark, workspace, tmp_path
):
    landing_dir = str(tmp_path / "inbox")
    day_end = datetime(2025, 3, 3, 23, 59, 59)
    midnight = datetime(2025, 3, 4)
    first_batch = [
        (1, day_end, [1, 1]),
        (2, midnight, [1, 9]),
        (3, midnight, [9]),
        (4, midnight, []),
        (5, midnight, None),
    ]
    for requests in (first_batch, [(1, day_end, [1, 1]), (6, day_end, [0, 1])]):
        land_requests(spark, landing_dir, requests)
        stream = runner.read_landing_stream(spark, landing_dir, "recommend_requests")
        serving.count_outcomes(
            stream, spark.range(2).toDF("image_id"), workspace
        ).awaitTermination()
    expected = {
        (date(2025, 3, 4), 0, outcome): 1
        for outcome in ("partial", "unknown", "empty", "malformed")
    }
    assert collect_by_key(workspace.table(serving.OUTCOMES).read(), 3) == expected | {
        (date(2025, 3, 3), 23, "answered"): 2
    }


def test_broadcasts_are_destroyed_after_each_batch(spark, workspace, tmp_path):
    broadcasts = []
    landing_dir = str(tmp_path / "inbox")
    land_requests(spark, landing_dir, [(1, datetime(2025, 3, 3), [1])])
    stream = runner.read_landing_stream(spark, landing_dir, "recommend_requests")
    runner.start(
        stream,
        workspace.path("progress"),
        lambda *_: broadcasts.append(share(spark, "value")),
    ).awaitTermination()
    with pytest.raises(Py4JJavaError, match="destroyed"):
        broadcasts[0].unpersist()
