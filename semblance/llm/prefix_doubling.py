"""Rank the suffixes of many texts by distributed prefix doubling.

A suffix is initially ranked by its first few bytes. Each pass pairs every position's rank with the rank at a growing
offset, sorts the pairs across the cluster and reranks, which doubles the prefix length that a rank represents
(Manber and Myers 1993). Unique suffixes are discarded as they are found (Dementiev et al. 2008), and the passes stop
at the target length. Two positions have equal ranks only if their bytes are equal.

Positions are stored in blocks of bounded size. Each block deduplicates its pairs before the shuffle to avoid hot keys.
Pairs are sorted by hash bucket and then by value: any order works for finding equal prefixes, and this one avoids skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.llm.buffers import (
    split_batches_by_bytes,
    factorize,
    flatten_bytes,
    group_minima,
    mix64,
    find_equal_runs,
)
from semblance.llm.records import BUCKETED_SCHEMA, Records, bucket_order
from semblance.session import get_parallelism
from semblance.steps import IntermediateTables

# Maximum number of leading bytes that are read as an integer to form a suffix's initial rank.
_INITIAL_WIDTH = 7
_POSITIONS_PER_BLOCK = 1 << 19
_POSITIONS_PER_BUCKET = 1 << 19
_DROPPED = -1

# A block holds excerpts, each followed by one padding position so that no pair spans two excerpts. Its `state` holds
# their raw bytes initially, and the rank of every position after each pass.
_EXCERPT_COLUMNS = ["block", "doc_ids", "starts", "offsets"]
_BLOCK_SCHEMA = (
    "doc_ids array<long>, starts array<long>, offsets array<long>, state binary"
)


def find_repeated_windows(
    excerpts: DataFrame,
    length: int,
    doc_id_bounds: tuple[int, int],
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``) covering each ``length``-byte window seen in an earlier document.

    Excerpts have a ``doc_id`` within ``doc_id_bounds``, a ``start`` and at least ``length`` ``bytes``. Co-locating
    similar excerpts reduces the shuffle size. ``excerpts`` must be a table of ``intermediates``, and is consumed.
    """
    blocks = excerpts.mapInArrow(_build_initial_blocks, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = intermediates.save(blocks, excerpts)
    num_positions = blocks.agg(F.sum(F.array_max("offsets"))).first()[0] or 0
    num_buckets = max(
        get_parallelism(blocks.sparkSession), num_positions // _POSITIONS_PER_BUCKET
    )

    widths = [length, (length + 1) // 2]
    while widths[-1] > _INITIAL_WIDTH:
        widths.append((widths[-1] + 1) // 2)
    # Hash buckets are balanced, so ranks stay far below this bound. `rerank` checks it.
    max_rank = 4 * (num_positions + 1024 * num_buckets)
    *rerank_passes, final_pass = (
        _DoublingPass(
            width, next_width - width, num_buckets, max_rank, reads_bytes=i == 0
        )
        for i, (width, next_width) in enumerate(pairwise(reversed(widths)))
    )
    for doubling_pass in rerank_passes:
        ranks = intermediates.save(doubling_pass.rerank(blocks))
        blocks = intermediates.save(doubling_pass.advance(blocks, ranks), blocks, ranks)
    first_docs = intermediates.save(final_pass.first_docs(blocks, doc_id_bounds))
    return intermediates.save(
        final_pass.later_windows(blocks, first_docs, doc_id_bounds), blocks, first_docs
    )


@dataclass(frozen=True)
class _RankPairs:
    """The distinct rank pairs of one block. ``codes[i]`` is the index of the pair at ``positions[i]``."""

    positions: np.ndarray
    codes: np.ndarray
    left: np.ndarray
    right: np.ndarray
    buckets: np.ndarray

    def answers(self, responses: pa.Table, layout: Records) -> np.ndarray:
        """Unpack the per-bucket responses into one value per distinct pair."""
        values = np.empty(len(self.left), np.int64)
        values[bucket_order(self.buckets)] = layout.unpack(
            responses.sort_by("bucket")["records"]
        )[0]
        return values


@dataclass(frozen=True)
class _DoublingPass:
    """One prefix-doubling pass, from ranks of ``width``-byte prefixes to ranks of ``width + offset`` bytes."""

    width: int
    offset: int
    buckets: int
    most_ranks: int
    reads_bytes: bool

    def rerank(self, blocks: DataFrame) -> DataFrame:
        """Return responses with each pair's new rank, or ``_DROPPED`` if the pair occurs only once."""

        def assign_ranks(
            bucket: int, dense_ranks: np.ndarray, is_repeated: np.ndarray
        ) -> np.ndarray:
            ranks = dense_ranks * self.buckets + bucket
            if ranks.max() > self.most_ranks:
                raise OverflowError("the buckets of rank pairs are filled too unevenly")
            return np.where(
                np.bincount(dense_ranks)[dense_ranks] + is_repeated > 1, ranks, _DROPPED
            )

        def is_repeated(block: pa.Table, pairs: _RankPairs) -> np.ndarray:
            return np.bincount(pairs.codes) > 1

        return self._sort(blocks, is_repeated, (0, 1), assign_ranks, self._rank_layout)

    def advance(self, blocks: DataFrame, responses: DataFrame) -> DataFrame:
        """Return the blocks updated with the ranks from ``rerank``."""

        def update_ranks(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            pairs = self._pairs(block)
            ranks = pairs.answers(block_responses, self._rank_layout)
            keep_mask = ranks != _DROPPED
            codes = np.full(_get_list_values(block, "offsets")[-1], _DROPPED, np.int32)
            codes[pairs.positions] = np.where(
                keep_mask, np.cumsum(keep_mask) - 1, _DROPPED
            )[pairs.codes]
            return block.select(_EXCERPT_COLUMNS).append_column(
                "state", [[self._write_state(codes, ranks[keep_mask])]]
            )

        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(update_ranks, f"block long, {_BLOCK_SCHEMA}")

    def first_docs(
        self, blocks: DataFrame, doc_id_bounds: tuple[int, int]
    ) -> DataFrame:
        """Return responses with the minimum ``doc_id`` in which each pair occurs."""

        def get_block_min(block: pa.Table, pairs: _RankPairs) -> np.ndarray:
            return group_minima(
                pairs.codes,
                _get_list_values(block, "doc_ids")[
                    _excerpt_indices(block, pairs.positions)
                ],
            )

        def get_global_min(
            bucket: int, dense_ranks: np.ndarray, block_minima: np.ndarray
        ) -> np.ndarray:
            return group_minima(dense_ranks, block_minima)[dense_ranks]

        return self._sort(
            blocks, get_block_min, doc_id_bounds, get_global_min, Records(doc_id_bounds)
        )

    def later_windows(
        self, blocks: DataFrame, responses: DataFrame, doc_id_bounds: tuple[int, int]
    ) -> DataFrame:
        """Return one span per run of consecutive windows for which ``first_docs`` found an earlier document."""

        def find_duplicate_spans(
            block: pa.Table, block_responses: pa.Table
        ) -> pa.Table:
            pairs = self._pairs(block)
            doc_ids = _get_list_values(block, "doc_ids")
            excerpt_idx = _excerpt_indices(block, pairs.positions)
            is_duplicate = (
                doc_ids[excerpt_idx]
                > pairs.answers(block_responses, Records(doc_id_bounds))[pairs.codes]
            )
            positions = pairs.positions[is_duplicate]
            run_starts, run_lengths = find_equal_runs(
                positions - np.arange(len(positions))
            )
            excerpt_idx = excerpt_idx[is_duplicate][run_starts]
            start = (
                positions[run_starts]
                - _get_list_values(block, "offsets")[excerpt_idx]
                + _get_list_values(block, "starts")[excerpt_idx]
            )
            end = start + run_lengths - 1 + self.width + self.offset
            return pa.table(
                {"doc_id": doc_ids[excerpt_idx], "start": start, "end": end}
            )

        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            find_duplicate_spans, "doc_id long, start long, end long"
        )

    def _sort(
        self,
        blocks: DataFrame,
        payload_fn: Callable,
        payload_bounds: tuple[int, int],
        response_fn: Callable,
        response_layout: Records,
    ) -> DataFrame:
        """Shuffle all pairs to their hash buckets, sort each bucket and return one response per pair.

        ``payload_fn`` computes the value sent with each pair. ``response_fn`` computes the responses from the bucket
        id, the pairs' dense ranks within the bucket and their payloads.
        """
        rank_bounds = (
            0,
            (1 << 8 * self.width) - 1 if self.reads_bytes else self.most_ranks,
        )
        request_layout = Records(rank_bounds, rank_bounds, payload_bounds)

        def partition_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                pairs = self._pairs(block)
                bucketed = request_layout.deal(
                    pairs.buckets, pairs.left, pairs.right, payload_fn(block, pairs)
                )
                yield from bucketed.append_column(
                    "block", pa.repeat(block["block"][0], len(bucketed))
                ).to_batches()

        def sort_bucket(bucket: pa.Table) -> pa.Table:
            left, right, payloads = request_layout.unpack(bucket["records"])
            order = np.lexsort((right, left))
            dense_ranks = np.zeros(len(order), np.int64)
            dense_ranks[order[1:]] = np.cumsum(
                (np.diff(left[order]) | np.diff(right[order])) != 0
            )
            responses = response_fn(bucket["bucket"][0].as_py(), dense_ranks, payloads)
            return bucket.set_column(
                1,
                "records",
                response_layout.pack(
                    request_layout.counts(bucket["records"]), responses
                ),
            )

        schema = f"{BUCKETED_SCHEMA}, block long"
        return (
            blocks.mapInArrow(partition_pairs, schema)
            .groupBy("bucket")
            .applyInArrow(sort_bucket, schema)
        )

    def _pairs(self, block: pa.Table) -> _RankPairs:
        codes, ranks = (
            self._first_ranks(block) if self.reads_bytes else self._read_state(block)
        )
        left = codes[: len(codes) - self.offset]
        right = codes[self.offset :]
        positions = np.flatnonzero((left != _DROPPED) & (right != _DROPPED))
        codes, distinct_pairs = factorize(
            left[positions].astype(np.int64) * len(ranks) + right[positions]
        )
        left, right = (
            ranks[rank_codes]
            for rank_codes in np.divmod(distinct_pairs, max(len(ranks), 1))
        )
        buckets = (
            mix64(mix64(left.view(np.uint64)) + right.view(np.uint64)) % self.buckets
        )
        return _RankPairs(positions, codes, left, right, buckets)

    def _first_ranks(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        offsets = _get_list_values(block, "offsets")
        uint64_windows = np.ndarray(
            offsets[-1], ">u8", block["state"][0].as_py() + bytes(8), strides=1
        )
        codes, ranks = factorize(
            (uint64_windows >> 64 - 8 * self.width).astype(np.int64)
        )
        codes[offsets[1:, None] - np.arange(1, self.width + 1)] = _DROPPED
        return codes, ranks

    @property
    def _rank_layout(self) -> Records:
        return Records((_DROPPED, self.most_ranks))

    def _write_state(self, codes: np.ndarray, ranks: np.ndarray) -> bytes:
        """Serialize a block's state, in which position ``i`` has rank ``ranks[codes[i]]``.

        Codes mostly increase by one, so they compress well when delta-encoded.
        """
        deltas = zstandard.compress(np.diff(codes, prepend=np.int32(0)).tobytes(), 1)
        return (
            len(deltas).to_bytes(8)
            + deltas
            + self._rank_layout.pack([len(ranks)], ranks)[0].as_py()
        )

    def _read_state(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        state = block["state"][0].as_py()
        ranks_offset = 8 + int.from_bytes(state[:8])
        codes = np.cumsum(
            np.frombuffer(zstandard.decompress(state[8:ranks_offset]), np.int32),
            dtype=np.int32,
        )
        return (
            codes,
            self._rank_layout.unpack(pa.chunked_array([[state[ranks_offset:]]]))[0],
        )


def _build_initial_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "bytes", _POSITIONS_PER_BLOCK):
        data, offsets = flatten_bytes(batch["bytes"])
        list_columns = [
            batch["doc_id"].to_numpy(),
            batch["start"].to_numpy(),
            offsets + np.arange(len(offsets)),
        ]
        columns = [
            *([values] for values in list_columns),
            [np.insert(data, offsets[1:], 0).tobytes()],
        ]
        yield pa.record_batch(columns, [*_EXCERPT_COLUMNS[1:], "state"])


def _get_list_values(block: pa.Table, name: str) -> np.ndarray:
    return block[name][0].values.to_numpy()


def _excerpt_indices(block: pa.Table, positions: np.ndarray) -> np.ndarray:
    counts = np.diff(np.searchsorted(positions, _get_list_values(block, "offsets")))
    return np.repeat(np.arange(len(counts)), counts)
