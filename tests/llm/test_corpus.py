from semblance.llm.__main__ import main
from semblance.llm.corpus import merge_spans, deduplicate_by_id
from semblance.llm.ranges import compute_range_bounds
from tests.llm.samples import read_column_by_id


def test_deduplicate_by_id_drops_duplicate_and_null_ids(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "b"), (None, "c"), (2, None)],
        "doc_id int, text string",
    )
    assert sorted(map(tuple, deduplicate_by_id(df).collect())) == [(1, "b"), (2, None)]


def test_merges_overlapping_adjacent_and_nested_spans(spark):
    spans = [
        (1, 0, 10),
        (1, 2, 3),
        (1, 5, 6),
        (1, 10, 12),
        (1, 13, 14),
        (1, 13, 14),
        (2, 12, 13),
    ]
    merged_df = merge_spans(
        spark.createDataFrame(spans, "doc_id long, start long, end long")
    )
    assert sorted(map(tuple, merged_df.collect())) == [
        (1, 0, 12),
        (1, 13, 14),
        (2, 12, 13),
    ]


def test_range_bounds_are_balanced_and_independent_of_partitioning(spark):
    bounds, other_bounds = (
        sorted(
            compute_range_bounds(spark.range(0, 100_000, 1, n), 100_000, 10).collect()
        )
        for n in (1, 7)
    )
    edges = [0, *(bound.id for bound in bounds), 100_000]
    assert (
        bounds == other_bounds
        and 7 <= len(bounds) <= 13
        and all(0 < b - a < 25_000 for a, b in zip(edges, edges[1:]))
    )


def test_cli_writes_job_output(spark, data_dir, tmp_path):
    main(["page_texts", "--data", data_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        read_column_by_id(data_dir, "pages", "page_id", "url")
    )
