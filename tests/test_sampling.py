"""Shuffles, samples and batches are unbiased, reproducible and independent of partitioning."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from semblance.layout import SPLITS
from semblance.operators import sampling
from semblance.operators.folding import fold_partitions
from semblance.operators.ranking import number_rows, top_per_group
from semblance.plans import sampling as jobs
from tests import brute_force
from tests.helpers import final_plan, collect_by_key, rows

SAMPLERS = {
    "shuffle": lambda labels, seed: sampling.shuffle_rows(labels, seed, ["label"]),
    "sample": lambda labels, seed: sampling.sample_per_class(labels, [0, 1], 5, seed),
    "batches": lambda labels, seed: sampling.balanced_batches(
        labels, [0, 1], 4, 30, seed
    ),
}


@pytest.mark.parametrize("draw", SAMPLERS)
def test_sampling_depends_only_on_seed_and_input_rows(spark, draw):
    labels = spark.range(120).selectExpr("id AS image_id", "int(id % 3) AS label")
    baseline = sorted(rows(SAMPLERS[draw](labels.coalesce(1), 42)))
    assert (
        sorted(
            rows(
                SAMPLERS[draw](
                    labels.repartition(7).sortWithinPartitions(F.desc("image_id")), 42
                )
            )
        )
        == baseline
    )
    assert sorted(rows(SAMPLERS[draw](labels, 43))) != baseline


def test_shards_are_disjoint_complete_and_balanced(spark, either):
    sharded = collect_by_key(jobs.shuffle_and_shard(spark, either.folder), 2)
    for split in SPLITS:
        split_rows = {
            image_id: row
            for (name, image_id), row in sorted(sharded.items())
            if name == split
        }
        positions = [position for _, position, _ in split_rows.values()]
        assert {
            image_id: row[0] for image_id, row in split_rows.items()
        } == either.labels(split)
        assert sorted(positions) == list(range(len(split_rows)))
        assert all(shard == position % 8 for _, position, shard in split_rows.values())
        assert (
            len(split_rows) < 500
            or abs(np.corrcoef(positions, range(len(split_rows)))[0, 1]) < 0.2
        )


def test_stratified_sample_takes_min_of_quota_and_class_size(spark, either):
    sampled = collect_by_key(jobs.sample_per_class(spark, either.folder), 3)
    assert sampled.keys() == {
        (split, label, i + 1)
        for split, quota in (("train", 20), ("test", 1))
        for label, size in Counter(either.labels(split).values()).items()
        for i in range(min(quota, size) if label < 10 else 0)
    }
    assert all(
        either.labels(split)[image_id] == label
        for (split, label, _), image_id in sampled.items()
    )
    assert len({(key[0], image_id) for key, image_id in sampled.items()}) == len(
        sampled
    )


def test_batches_are_balanced_varied_and_uniformly_sampled(spark, either):
    batches_by_label = defaultdict(lambda: defaultdict(list))
    labels = either.labels("train")
    for step, label, slot, image_id in sorted(
        rows(jobs.balanced_batches(spark, either.folder))
    ):
        assert slot == len(batches_by_label[label][step])
        batches_by_label[label][step].append(image_id)
    assert batches_by_label.keys() == set(labels.values()) & set(
        brute_force.TRAINED_CLASSES
    )
    for label, batches in batches_by_label.items():
        sample_counts = Counter(
            image_id for batch in batches.values() for image_id in batch
        )
        assert list(batches) == list(range(1100))
        assert sample_counts.keys() == {
            image_id for image_id in labels if labels[image_id] == label
        }
        assert all(
            len(batch) == 20 and len(set(batch)) == min(20, len(sample_counts))
            for batch in batches.values()
        )
        assert max(sample_counts.values()) < 1.2 * min(sample_counts.values())
        assert (
            len(sample_counts) < 40 or len(set(map(frozenset, batches.values()))) > 100
        )


def test_batches_can_sample_a_subset_of_classes(spark):
    labels = spark.range(50).selectExpr("id AS image_id", "int(id % 5) AS label")
    batches = sampling.balanced_batches(
        labels, range(5), per_class=3, steps=200, seed=1, classes_per_batch=2
    )
    actual = [
        tuple(labels)
        for _, labels in rows(
            batches.groupBy("step").agg(F.sort_array(F.collect_list("label")))
        )
    ]
    assert len(actual) == 200 and set(actual) == {
        (a,) * 3 + (b,) * 3 for a, b in combinations(range(5), 2)
    }


def test_row_numbering_spreads_skewed_group_across_partitions(spark):
    # Use enough rows that adaptive query execution does not coalesce the range partitions.
    n_rows = 1_500_000
    skewed_df = spark.range(n_rows).selectExpr(
        "xxhash64(id) AS key", "IF(id % 10 = 0, nullif(id % 3, 1), 7) AS label"
    )
    numbered_df = number_rows(skewed_df, ["label"], ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    pdf = numbered_df.toArrow().sort_by("key").to_pandas()
    assert (pdf["position"] == pdf.groupby("label", dropna=False).cumcount()).all()
    assert len(pdf) == n_rows and pdf["task"].value_counts().max() < 0.3 * n_rows


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group_handles_skewed_group(spark, limit):
    top_df = top_per_group(
        spark.range(20_000).selectExpr("-id AS key", "id < 2 AS small"),
        ["small"],
        ["key"],
        limit,
    )
    expected = [(-19_999 + rank, False, rank + 1) for rank in range(limit)] + [
        (-1, True, 1),
        (0, True, 2),
    ]
    assert sorted(rows(top_df)) == expected
    assert limit > 1000 or "Partial" in final_plan(top_df)


def test_fold_partitions_tree_aggregates_partial_results(spark):
    def count_and_sum(batches):
        for batch in batches:
            yield np.array([len(batch), batch["id"].to_numpy().sum()])

    df = spark.range(0, 1000, 1, 11).where("id < 300 OR id > 500")
    ids = [i for i in range(1000) if not 300 <= i <= 500]
    assert fold_partitions(
        df, 11, count_and_sum, np.zeros(2), gather_bytes=48
    ).tolist() == [len(ids), sum(ids)]
