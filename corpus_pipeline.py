"""Corpus pipeline: filter, deduplicate, redact and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the dataset directory. Every stage except the last
returns documents. All stages handle edge cases the same way:

* Rows with a null ``doc_id`` are dropped. For duplicate ids, the row whose JSON representation sorts last is kept.
* Each text is processed in full by one task, regardless of length. A null ``lang`` or ``source`` is a distinct value.
* Empty input produces empty output.
* Extra columns pass through unchanged, regardless of name, until the packing stage drops them.
"""

from pyspark.sql import DataFrame, SparkSession

from semblance.llm import jaccard_join, packing, quality, secret_scan, suffix_dedup
from semblance.llm.jobs import read_table
from semblance.steps import IntermediateTables


def filter_low_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repetitive documents and perplexity outliers relative to the documents labelled as good.

    Null, empty and blank texts are dropped. Texts exactly at a threshold, or in a language with no model, are kept.
    """
    return quality.filter_clean_documents(
        docs, quality.select_trusted_ids(read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    The similarity threshold is 0.8, inclusive. Null, empty and blank texts count as duplicates of each other.
    """
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents with no remaining content.

    The occurrence with the smallest document id is kept. Null and empty texts pass through unchanged.
    """
    return suffix_dedup.strip_repeats(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, merging overlapping matches. No documents are dropped; null and empty texts are unchanged."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and pack them into sequences that mix the sources evenly.

    A null or empty text produces only the end token. Sources of equal size are ordered by name.
    """
    return packing.pack(docs)


STAGES = [
    ("quality_classifier", filter_low_quality_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage reads the previous stage's output from shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    consumed_dfs = []
    *filter_stages, (_, pack_stage) = STAGES
    with IntermediateTables(spark, "corpus") as intermediates:
        for _, stage in filter_stages:
            docs = intermediates.save(stage(spark, docs, sf_dir), *consumed_dfs)
            consumed_dfs = [docs]
        # Packing materializes its own token ids, so its result stays valid after the last intermediate table is gone.
        return pack_stage(spark, docs, sf_dir)
