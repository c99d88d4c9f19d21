"""Input conventions and shared DataFrame transformations for the corpus operators.

**Deduplication by id.** Results are keyed by id, so operators that compare rows drop those with a null id.
Among rows with the same id, they keep the one whose JSON representation sorts last.

**Empty tables.** Every operator accepts an empty table and returns an empty result with its usual schema.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semblance.operators.joins import broadcast_if_small, hint_sort_merge
from semblance.operators.ranking import first_per_group
from semblance.session import ship_package
from semblance.steps import IntermediateTables

_SPAN_BYTES = 128

Edit = Callable[[Column, Column], Column]


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop null ids and keep one row per id. Only the ids are shuffled unless there are duplicates."""
    ship_package(rows.sparkSession)
    rows = rows.filter(F.col(key).isNotNull()).withColumn(key, F.col(key).cast("long"))
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    keyed_rows = rows.select(key, F.struct("*").alias("row"))
    return first_per_group(keyed_rows, [key], [F.to_json("row").desc()]).select("row.*")


def select_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by id and select ``doc_id``, ``text`` and ``columns``. Null texts become empty strings."""
    return deduplicate_by_id(docs).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), *columns
    )


def apply_span_edits(
    docs: DataFrame, spans: DataFrame, edit: Edit, drop: Edit | None = None
) -> DataFrame:
    """Replace the text of each document that has ``spans`` with ``edit(text, spans)``, keeping all columns.

    Recomputes ``n_chars`` if present, and filters out documents for which ``drop(text, spans)`` is true. The spans are
    counted first and broadcast if small enough, to avoid shuffling the texts.
    """
    spans = broadcast_if_small(
        spans, spans.agg(F.sum(F.size("spans"))).first()[0] or 0, _SPAN_BYTES
    )
    rows = (
        deduplicate_by_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(spans, "doc_id", "left")
    )
    text, spans = F.col("row.text"), F.col("spans")
    if drop:
        rows = rows.filter(spans.isNull() | ~drop(text, spans))
    edited_row = F.col("row").withField("text", F.col("edited"))
    if "n_chars" in docs.columns:
        edited_row = edited_row.withField(
            "n_chars", F.length("edited").cast(docs.schema["n_chars"].dataType)
        )
    rows = rows.withColumn("edited", edit(text, spans))
    return rows.select(
        F.when(spans.isNull(), F.col("row")).otherwise(edited_row).alias("row")
    ).select("row.*")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate by id and anti-join on ``doc_id`` with the materialised table ``excluded``, keeping all columns."""
    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return rows.join(
        broadcast_if_small(excluded.select("doc_id"), excluded.count()),
        "doc_id",
        "left_anti",
    ).select("row.*")


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, join_key: str, steps: IntermediateTables
) -> DataFrame:
    """Join rows with their aggregate on a potentially skewed key.

    The aggregate is materialised first, because Spark only splits skewed partitions when the join shuffles both sides.
    """
    return rows.join(hint_sort_merge(steps.save(aggregate)), join_key)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans (``doc_id``, ``start``, exclusive ``end``)."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_gap_flags = spans.select(
        "doc_id", "start", "end", (F.col("start") > prev_max_end).alias("after_gap")
    )
    run_id = F.count_if("after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    runs = with_gap_flags.withColumn("run", run_id).groupBy("doc_id", "run")
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def collect_spans(spans: DataFrame) -> DataFrame:
    """Collect the spans of each ``doc_id`` into a sorted ``spans`` array."""
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
