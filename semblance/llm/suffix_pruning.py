"""Prune suffixes that are guaranteed to be unique before prefix doubling ranks them.

A *window* is the prefix of a suffix, with length equal to the minimum repeat length. Its *anchor* is the minimum hash
of its k-grams (a minimizer: Roberts et al. 2004), so equal windows have equal anchors. If a window's anchor occurs in
no other document, neither does the window. Adjacent windows usually share an anchor, so the check needs only about
one record per ten bytes. Hashes are only used to exclude windows, so a collision never changes the result.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from semblance.llm.buffers import (
    split_batches_by_bytes,
    factorize,
    flatten_bytes,
    coalesce_tables,
    group_any,
    group_minima,
    mix64,
    deterministic_uint64s,
    find_equal_runs,
)
from semblance.llm.records import BUCKETED_SCHEMA, Records
from semblance.session import get_parallelism

_BYTE_HASHES = deterministic_uint64s("anchor bytes", 256)
_MULTIPLIERS = deterministic_uint64s("anchor multipliers", 64) | 1

_HASH_BATCH_SIZE = 1 << 16
_RUNS_PER_BLOCK = 1 << 18
_TEXT_BYTES_PER_BUCKET = 2 << 20
_MAX_RUN_LENGTH = 255


class CorpusExtent(NamedTuple):
    """Corpus statistics that determine the bit widths of packed record fields."""

    first_doc: int
    last_doc: int
    longest: int
    total: int


def find_candidate_spans(
    texts: DataFrame, window_size: int, extent: CorpusExtent
) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``) of ``bytes`` that cover every window found in multiple documents.

    Similar spans tend to have the same minimum ``anchor``. Every text must be at least ``window_size`` bytes long.
    """
    num_buckets = max(
        get_parallelism(texts.sparkSession), extent.total // _TEXT_BYTES_PER_BUCKET
    )
    anchor_bits = min(62, extent.total.bit_length() + 8)
    layout = Records(
        (0, (2 << anchor_bits) - 1),
        (extent.first_doc, extent.last_doc),
        (0, extent.longest),
        (0, _MAX_RUN_LENGTH),
    )

    def bucket_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_tables(
            _find_anchor_runs(batches, window_size, anchor_bits), _RUNS_PER_BLOCK
        ):
            anchor, doc_id, start, run_length = (
                column.to_numpy() for column in block.columns
            )
            group_ids = factorize(anchor)[0]
            row_indices = np.arange(len(block))
            is_shared = _occurs_in_multiple_docs(group_ids, doc_id)
            # To avoid skew, an anchor known to be shared keeps one record in its own bucket and the rest are salted.
            is_salted = is_shared & (
                row_indices > group_minima(group_ids, row_indices)[group_ids]
            )
            bucket_ids = (anchor + row_indices * is_salted) % num_buckets
            yield from layout.deal(
                bucket_ids, anchor << 1 | is_shared, doc_id, start, run_length
            ).to_batches()

    def bucket_shared_runs_by_doc(bucket: pa.Table) -> pa.Table:
        flagged_anchor, doc_id, start, run_length = layout.unpack(bucket["records"])
        is_shared = _occurs_in_multiple_docs(
            factorize(flagged_anchor >> 1)[0], doc_id, known=flagged_anchor & 1 == 1
        )
        bucket_ids = mix64(doc_id[is_shared].view(np.uint64)) % num_buckets
        return layout.deal(
            bucket_ids,
            flagged_anchor[is_shared] >> 1,
            doc_id[is_shared],
            start[is_shared],
            run_length[is_shared],
        )

    def merge_adjacent_runs(bucket: pa.Table) -> pa.Table:
        fields = layout.unpack(bucket["records"])
        order = np.lexsort((fields[2], fields[1]))
        anchor, doc_id, start, run_length = (values[order] for values in fields)
        first_rows = np.flatnonzero(
            np.r_[
                True,
                (doc_id[1:] != doc_id[:-1]) | (start[1:] != (start + run_length)[:-1]),
            ]
        )
        ends = np.maximum.reduceat(start + run_length, first_rows) + window_size - 1
        min_anchor = np.minimum.reduceat(anchor, first_rows)
        return pa.table(
            {
                "doc_id": doc_id[first_rows],
                "start": start[first_rows],
                "end": ends,
                "anchor": min_anchor,
            }
        )

    shared_runs = (
        texts.mapInArrow(bucket_by_anchor, BUCKETED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(bucket_shared_runs_by_doc, BUCKETED_SCHEMA)
    )
    return shared_runs.groupBy("bucket").applyInArrow(
        merge_adjacent_runs, "doc_id long, start long, end long, anchor long"
    )


def _occurs_in_multiple_docs(
    group_ids: np.ndarray, doc_id: np.ndarray, known: np.ndarray | bool = False
) -> np.ndarray:
    return group_any(
        group_ids, known | (doc_id > group_minima(group_ids, doc_id)[group_ids])
    )[group_ids]


def _find_anchor_runs(
    batches: Iterable[pa.RecordBatch], window_size: int, anchor_bits: int
) -> Iterator[pa.Table]:
    """Yield runs of consecutive windows that share an anchor."""
    kgram_size = max(1, window_size * 2 // 3 - 1)
    for batch in split_batches_by_bytes(batches, "bytes", _HASH_BATCH_SIZE):
        data, offsets = flatten_bytes(batch["bytes"])
        anchors = _BYTE_HASHES.take(data)
        for step, multiplier in zip(_doubling_steps(kgram_size), _MULTIPLIERS):
            anchors = anchors[:-step] * multiplier + anchors[step:]
        for step in _doubling_steps(window_size - kgram_size + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        window_start_limits = offsets[1:] - window_size + 1
        boundaries = [
            find_equal_runs(anchors)[0],
            np.arange(0, len(anchors), _MAX_RUN_LENGTH),
            offsets[:-1],
            window_start_limits,
        ]
        boundaries = np.sort(np.concatenate(boundaries), kind="stable")
        row_indices = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
        is_run = (boundaries[:-1] < window_start_limits[row_indices]) & (
            boundaries[:-1] < boundaries[1:]
        )
        row_indices = row_indices[is_run]
        starts = boundaries[:-1][is_run]
        ends = boundaries[1:][is_run]
        anchor = (mix64(anchors[starts]) >> 64 - anchor_bits).view(np.int64)
        columns = [
            anchor,
            batch["doc_id"].to_numpy()[row_indices],
            starts - offsets[row_indices],
            ends - starts,
        ]
        yield pa.table(columns, ["anchor", "doc_id", "start", "windows"])


def _doubling_steps(span: int) -> Iterator[int]:
    """Yield the shifts at which to combine an array with itself so that each element covers ``span`` elements."""
    covered = 1
    while covered < span:
        yield (step := min(covered, span - covered))
        covered += step
