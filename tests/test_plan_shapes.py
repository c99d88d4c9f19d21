"""Check the physical plan properties that the jobs need in order to scale."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from semblance.neighbors.join import Limits, nearest_neighbors
from semblance.neighbors.scan import ScannedCorpus
from semblance.neighbors.tiles import TiledCorpus
from semblance.operators import joins
from semblance.operators.recommend import probed_neighbor_lists
from semblance.operators.search import as_corpus
from semblance.plans import images, models, sampling, searches, vectors
from semblance.session import temporary_settings
from semblance.sources.files import list_files
from tests.helpers import final_plan, rows, make_vector_df


@pytest.mark.parametrize(
    "job",
    [
        images.pack_pixels,
        sampling.filter_training_classes,
        vectors.normalize_vectors,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, awkward_dir, job):
    assert not re.search("Exchange|Python|Arrow", final_plan(job(spark, awkward_dir)))


def test_requests_are_parsed_once_and_in_the_jvm(spark, awkward_dir):
    plan = final_plan(searches.lookup_embeddings(spark, awkward_dir))
    assert plan.count("regexp_extract_all") == 1 and not re.search("Python|Arrow", plan)


def test_model_inference_runs_once_per_split(spark, awkward_dir):
    assert (
        final_plan(models.embed_images(spark, awkward_dir)).count("ArrowEvalPython")
        <= 2
    )


def test_filters_are_pushed_down_to_pixel_scan(spark, awkward_dir):
    assert "PushedFilters: [In(label" in final_plan(
        sampling.filter_training_classes(spark, awkward_dir)
    )
    assert "PushedFilters: [In(image_id" in final_plan(
        sampling.first_n_per_class(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "job",
    [images.dataset_counts, images.audit_image_coverage, sampling.sample_per_class],
)
def test_audits_prune_pixel_and_file_content_columns(spark, awkward_dir, job):
    assert not re.search("pixel_0|content", final_plan(job(spark, awkward_dir)))


def test_file_listing_is_not_auto_broadcast(spark, tmp_path):
    joined_df = list_files(spark, str(tmp_path)).join(
        spark.range(10**9).selectExpr("string(id) AS path"), "path"
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hot_key", [42, None])
def test_lookup_salts_hot_key_across_partitions(spark, monkeypatch, hot_key):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    skewed_df = spark.range(6000).withColumn(
        "key", F.when(F.col("id") < 5000, hot_key).otherwise(F.col("id") % 200 * 10)
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = rows(
            joins.lookup(skewed_df, lookup_df, "key").withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert sorted(row[0] for row in actual) == list(range(6000))
    assert all(
        value == (None if key is None or key >= 1000 else -key)
        for _, key, value, _ in actual
    )
    assert max(Counter(row[3] for row in actual).values()) < 2000


def test_merged_table_is_read_without_shuffle_or_join(spark, workspace, large_plans):
    table = workspace.keyed_table("numbers", ["id"])
    for count in (1000, 10, 5):
        table.merge(spark.range(count))
    assert not re.search("Exchange|Join", final_plan(table.read()))


@pytest.mark.parametrize(
    "corpus, limits", [(TiledCorpus, Limits(0, 0)), (ScannedCorpus, Limits())]
)
def test_search_scans_only_probed_cells(spark, workspace, monkeypatch, corpus, limits):
    matrix = np.random.default_rng(0).normal(size=(900, 2))
    workspace.index().create(
        make_vector_df(spark, dict(enumerate(matrix))), dimension=2
    )
    snapshot = workspace.index().snapshot()
    query = make_vector_df(spark, {0: [0, 0]}).selectExpr(
        "embedding AS vector", "70 AS k"
    )
    probing = snapshot.probing(1)
    scans, original_search = [], corpus.search
    monkeypatch.setattr(
        corpus,
        "search",
        lambda *args: scans.append(original_search(*args)) or scans[-1],
    )
    monkeypatch.setattr("semblance.neighbors.join.DEFAULT_LIMITS", limits)
    nearest_neighbors(query, as_corpus(snapshot.vectors, probing), probing=probing)
    probed_neighbor_lists(
        snapshot.vectors, snapshot.vectors.filter("image_id = 42"), snapshot.probes(3)
    )
    for scan in (scans[0], scans[-1]):
        assert re.search(
            r"PushedFilters: \[[^\]]*(In|EqualTo)\(centre_id", final_plan(scan)
        )
