"""Exact substring deduplication (Lee et al. 2022): ranks suffixes to remove passages found in an earlier document.

Identical documents are ranked only once, and suffixes known to be unique are skipped (``suffix_pruning``).
All repeats between distinct texts are then derived from the ranks computed by ``prefix_doubling``.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.llm.corpus import (
    merge_spans,
    collect_spans,
    select_texts,
    apply_span_edits,
)
from semblance.llm.prefix_doubling import find_repeated_windows
from semblance.llm.suffix_pruning import CorpusExtent, find_candidate_spans
from semblance.operators.joins import hint_sort_merge
from semblance.steps import IntermediateTables, saved

_SUFFIXES_PER_EXCERPT = 1 << 16


def find_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Find the maximal UTF-8 byte spans (``doc_id``, ``start``, exclusive ``end``) repeated from earlier documents.

    A byte is repeated if it is part of a ``min_length``-byte substring that also occurs in a document with a smaller
    id. Repeats within a single document do not count, and null, empty and shorter texts have none. Texts are searched
    in full regardless of length. The standard ``doc_id`` rule applies, and other columns are ignored.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = _as_bytes(docs).filter(F.length("bytes") >= min_length)
    with IntermediateTables(docs.sparkSession, "suffixes") as steps:
        digests = steps.save(
            texts.selectExpr(
                "doc_id", "length(bytes) AS size", "unhex(sha2(bytes, 256)) AS digest"
            )
        )
        stats = digests.agg(
            F.min("doc_id"), F.max("doc_id"), F.max("size"), F.sum("size")
        ).first()
        extent = CorpusExtent(*(stat or 0 for stat in stats))
        canonical_ids = hint_sort_merge(
            steps.save(
                digests.groupBy("digest")
                .agg(F.min("doc_id").alias("doc_id"))
                .drop("digest")
            )
        )
        duplicate_doc_spans = digests.join(
            canonical_ids, "doc_id", "left_anti"
        ).selectExpr("doc_id", "0L", "bigint(size)")

        unique_texts = steps.save(texts.join(canonical_ids, "doc_id", "left_semi"))
        candidate_spans = steps.save(
            find_candidate_spans(unique_texts, min_length, extent)
        )
        excerpts = steps.save(
            _extract_excerpts(unique_texts, candidate_spans, min_length),
            unique_texts,
            candidate_spans,
        )
        windows = find_repeated_windows(
            excerpts, min_length, (extent.first_doc, extent.last_doc), steps
        )
        return saved(merge_spans(windows).union(duplicate_doc_spans), "repeats")


def remove_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``spans`` from ``find_repeats`` and remaining ``kept`` bytes."""
    spans = collect_spans(find_repeats(docs, min_length))
    joined = (
        _as_bytes(docs)
        .join(hint_sort_merge(spans), "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )
    remaining_bytes = F.arrow_udf(_remove_byte_spans, "binary")(
        "bytes", "spans.start", "spans.end"
    )
    return joined.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


def strip_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove repeated spans from each document's text, preserving all columns.

    A character partially covered by a span is removed entirely. Documents whose whole text is repeated are dropped.
    """
    spans = collect_spans(find_repeats(docs, min_length))
    return apply_span_edits(
        docs,
        spans,
        edit=lambda text, spans: F.arrow_udf(_remove_text_spans, "string")(
            text, spans["start"], spans["end"]
        ),
        drop=lambda text, spans: spans[0]["end"] - spans[0]["start"]
        == F.octet_length(text),
    )


def _as_bytes(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(
        "doc_id", F.col("text").cast("binary").alias("bytes")
    )


def _extract_excerpts(texts: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """Extract the spans' bytes as overlapping chunks of bounded size, sorted to co-locate similar chunks."""
    step = _SUFFIXES_PER_EXCERPT
    chunks = spans.selectExpr(
        "*", f"explode(sequence(0, end - start - {length}, {step})) AS skip"
    )
    bounds_expr = f"struct(anchor, skip, start + skip AS start, least(end - start - skip, {step + length - 1}) AS size)"
    joined = texts.join(
        hint_sort_merge(
            chunks.groupBy("doc_id").agg(
                F.expr(f"collect_list({bounds_expr}) AS pieces")
            )
        ),
        "doc_id",
    )
    excerpt_expr = """struct(p.anchor AS anchor, p.skip AS skip, p.start AS start,
                      substring(bytes, p.start + 1, p.size) AS bytes)"""
    sort_cols = ["anchor", "skip", "doc_id"]
    excerpts = joined.selectExpr(
        "doc_id", f"inline(transform(pieces, p -> {excerpt_expr}))"
    )
    return (
        excerpts.repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
        .select("doc_id", "start", "bytes")
    )


def _remove_byte_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def remove_spans(
        text: bytes | None, starts: list[int] | None, ends: list[int] | None
    ) -> bytes | None:
        return (
            b"".join(
                text[gap_start:gap_end]
                for gap_start, gap_end in zip([0, *ends], [*starts, None])
            )
            if starts
            else text
        )

    return pa.array(
        map(
            remove_spans,
            (text.as_py() for text in texts),
            starts.to_pylist(),
            ends.to_pylist(),
        ),
        pa.binary(),
    )


def _remove_text_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    remaining_bytes = (
        text.as_py()
        for text in _remove_byte_spans(texts.cast(pa.binary()), starts, ends)
    )
    return pa.array(
        (
            text if text is None else text.decode(errors="ignore")
            for text in remaining_bytes
        ),
        pa.string(),
    )
