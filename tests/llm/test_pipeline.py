import pytest

import corpus_pipeline
from semblance.steps import saved
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    make_dirty_df,
)
from tests.llm.test_packing import assert_contiguous_packing, token_ids


def write_dataset(spark, dataset_dir, texts, num_trusted: int) -> str:
    make_dirty_df(make_documents_df(spark, texts)).write.parquet(
        str(dataset_dir / "documents.parquet")
    )
    labels = spark.range(num_trusted).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.write.parquet(str(dataset_dir / "labels.parquet"))
    return str(dataset_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    clean = {seed: prose(seed, 300, 800) for seed in range(80)}
    prefix = prose(90, 200, 800) + "."
    suffix = "." + prose(91, 200, 800)
    passage = clean[3][200:800]
    # The low-quality texts and the credential are synthetic test data.
    low_quality = dict(
        enumerate([*EDGE_CASE_TEXTS[:4], "$$$ ".join(clean[0].split())], 100)
    )
    injected = {
        200: clean[1],
        201: clean[2] + " lo",
        202: prefix + passage + suffix,
        203: prose(92, 200, 800),
    }
    texts = (
        clean
        | low_quality
        | injected
        | {203: injected[203] + " token=not.a.real.token", 204: prose(93, 200_000, 800)}
    )
    dataset_dir = write_dataset(spark, tmp_path, texts, len(clean))

    docs, stage_outputs = spark.read.parquet(f"{dataset_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_dtypes = (
            saved(stage(spark, docs, dataset_dir), "stage"),
            docs.dtypes,
        )
        assert docs.dtypes == input_dtypes
        stage_outputs.append(
            {doc_id: row["text"] for doc_id, row in collect_by_id(docs).items()}
        )
    assert stage_outputs[0] == {
        doc_id: text for doc_id, text in texts.items() if doc_id not in low_quality
    }
    assert stage_outputs[1] == {
        doc_id: text
        for doc_id, text in stage_outputs[0].items()
        if doc_id not in (200, 201)
    }
    assert stage_outputs[2] == stage_outputs[1] | {202: prefix + suffix}
    assert stage_outputs[3] == stage_outputs[2] | {203: injected[203] + " [SECRET]"}
    assert_contiguous_packing(
        corpus_pipeline.run(spark, dataset_dir).toArrow().to_pylist(),
        token_ids(stage_outputs[3]),
        2048,
    )


def test_quality_filter_uses_vocabulary_from_all_trusted_documents(spark, tmp_path):
    def make_topic_text(topic: int, seed: int) -> str:
        return " ".join(f"{word}{topic}" for word in prose(seed, 300, 60).split())

    # Each of the 12 synthetic topics has its own vocabulary, covered by only three trusted documents.
    trusted = [make_topic_text(seed % 12, seed) for seed in range(36)]
    dataset_dir = write_dataset(
        spark,
        tmp_path,
        trusted + [make_topic_text(topic, 100 + topic) for topic in range(16)],
        36,
    )
    filtered_df = corpus_pipeline.filter_low_quality_documents(
        spark, spark.read.parquet(f"{dataset_dir}/documents.parquet"), dataset_dir
    )
    assert sorted(collect_by_id(filtered_df)) == [*range(36 + 12)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, texts):
    assert (
        corpus_pipeline.run(spark, write_dataset(spark, tmp_path, texts, 0)).count()
        == 0
    )
