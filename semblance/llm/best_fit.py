"""Best-fit sequence packing that only splits documents longer than one sequence (Ding et al. 2024).

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. A lower
bound then either certifies the partition's sequence count as optimal or shows an optimality gap. All partitions use the
dual feasible function that is tightest for their combined pieces, so their bounds are additive: a partition that meets
its bound can only gain by filling its least-full sequence, which it leaves open for repacking. Partitions with a gap
finalize only the sequences filled exactly by one or two pieces, which also occur in some optimal packing, and leave
all other pieces open. Each exchange round repartitions and repacks the open pieces.

Packing uses only piece keys and lengths; the tokens are joined to their placements once, at the end.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.functions.arrow import repeat_with_index
from semblance.functions.hashing import bucket
from semblance.llm.bin_bounds import compute_bin_lower_bound, select_best_dual_function
from semblance.llm.buffers import (
    split_batches_by_bytes,
    cut,
    flatten_bytes,
    lengths_to_offsets,
)
from semblance.llm.corpus import select_texts
from semblance.llm.vocabulary import load_vocabulary
from semblance.operators.joins import hint_sort_merge
from semblance.session import ship_package, get_parallelism
from semblance.steps import IntermediateTables, saved

_ENCODE_BATCH_BYTES = 1 << 21
_PIECE_KEY = ["doc_id", "piece"]
_PACKED_SCHEMA = "doc_id long, piece int, length long, number long, sequence_id long, offset long, is_open boolean, bound long"


class PackingResult(NamedTuple):
    """Packed ``pieces``, a ``lower_bound`` on the sequence count of any packing, and optimality ``certificates``.

    ``certificates`` has one row per ``partition`` and ``exchange`` round, where round 0 is the initial packing. Each
    row holds the partition's number of ``sequences`` and the ``lower_bound`` on that number.
    """

    pieces: DataFrame
    lower_bound: int
    certificates: DataFrame


def pack(
    docs: DataFrame, capacity: int = 2048, eos_id: int = 0, tokenizer: str | None = None
) -> PackingResult:
    """Run ``split_documents``, then ``pack_pieces``. Use ``packing.sequences`` to assemble the training sequences."""
    return pack_pieces(split_documents(docs, capacity, eos_id, tokenizer), capacity)


def split_documents(
    docs: DataFrame, capacity: int = 2048, eos_id: int = 0, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Each row has ``doc_id``, a zero-based ``piece`` index, its ``start`` and ``length`` in the document, and its token
    ``ids`` as little-endian 32-bit integers. A null or empty text produces one token, and empty input produces no rows.
    Long texts are encoded in full, using about 16 times their size in memory. Null and duplicate document ids are
    handled by ``select_texts``; extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    get_vocabulary = load_vocabulary(docs.sparkSession, tokenizer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _ENCODE_BATCH_BYTES):
            ids, offsets = get_vocabulary().encode(*flatten_bytes(batch["text"]))
            ids = np.insert(ids.astype("<u4"), offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            doc_idx, piece_idx = repeat_with_index(-(-token_counts // capacity))
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
            position_cols = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
            }
            yield pa.record_batch(
                position_cols
                | {
                    "length": lengths,
                    "ids": cut(ids, lengths_to_offsets(lengths)).cast(pa.binary()),
                }
            )

    return select_texts(docs).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 1 << 14,
    patience: float = 0.9,
) -> PackingResult:
    """Assign each distinct piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and a contiguous ``offset``.

    Each partition holds about ``partition_pieces`` pieces. Exchange rounds stop once all open pieces have been packed
    in a single partition, or a round leaves at least the fraction ``patience`` of them open. A round never increases
    the sequence count. Ties in length are broken by id, so the result is independent of the input partitioning.
    """
    if partition_pieces < 1 or patience > 1:
        raise ValueError("a partition must hold pieces, and the patience is at most 1")
    spark = pieces_df.sparkSession
    ship_package(spark)
    pieces_df = saved(pieces_df.drop("sequence_id", "offset"), "pieces")
    with IntermediateTables(spark, "best-fit") as intermediates:
        open_df, round_dfs = pieces_df.select(*_PIECE_KEY, "length"), []
        counts = all_counts = _length_counts(open_df, capacity)
        while True:
            num_partitions = max(1, math.ceil(counts.sum() / partition_pieces))
            round_dfs.append(
                intermediates.save(
                    _pack_partitions(
                        open_df,
                        num_partitions,
                        len(round_dfs),
                        select_best_dual_function(counts),
                    )
                )
            )
            if num_partitions == 1:
                break
            open_df, prev_open_count = round_dfs[-1].filter("is_open"), counts.sum()
            counts = _length_counts(open_df, capacity)
            if (
                not counts.any()
                or len(round_dfs) > 1
                and counts.sum() >= patience * prev_open_count
            ):
                break

        closed_dfs = [round_df.filter("NOT is_open") for round_df in round_dfs[:-1]]
        placements_df = saved(
            reduce(DataFrame.union, closed_dfs, round_dfs[-1]).select(
                *_PIECE_KEY, "sequence_id", "offset"
            ),
            "places",
        )
        sequences_by_partition = (
            reduce(DataFrame.union, round_dfs)
            .filter("offset = 0")
            .groupBy("exchange", "partition")
        )
        certificates_df = sequences_by_partition.agg(
            F.count("*").alias("sequences"), F.max("bound").alias("lower_bound")
        )
        lower_bound = compute_bin_lower_bound(
            all_counts, select_best_dual_function(all_counts)
        )
        return PackingResult(
            pieces_df.join(hint_sort_merge(placements_df), _PIECE_KEY),
            lower_bound,
            saved(certificates_df, "certificates"),
        )


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r is set while some bin has exactly r free, so the lowest set bit at or above a size is its best fit.
    free_space_mask, placements = 0, []
    for item_idx, size in enumerate(sizes.tolist()):
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item_idx
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << free_space - size
        placements.append((bin_id, capacity - free_space))
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T)


def _length_counts(pieces_df: DataFrame, capacity: int) -> np.ndarray:
    """Return a histogram of piece lengths from 0 to ``capacity``."""
    counts_by_length = dict(
        pieces_df.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts_by_length:
        raise ValueError(f"the length of every piece must be from 1 to {capacity}")
    return np.array([counts_by_length.get(length, 0) for length in range(capacity + 1)])


def _pack_partitions(
    pieces_df: DataFrame, num_partitions: int, round_idx: int, dual_function: np.ndarray
) -> DataFrame:
    """Hash-partition the pieces, then pack each partition and compute its lower bound.

    After the initial round, pieces are partitioned by ``sequence_id`` to keep each sequence in one partition.
    """
    capacity = len(dual_function) - 1

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sizes = table["length"].to_numpy()
        # A sequence's id is the number of its first piece. Piece numbers are stable across rounds.
        piece_numbers = (
            table["number"].to_numpy()
            if round_idx
            else (table["partition"][0].as_py() << 32) + np.arange(len(table))
        )
        first_piece_idx, offsets = best_fit(sizes, capacity)
        sequence_ids = piece_numbers[first_piece_idx]
        if round_idx and np.count_nonzero(offsets) < np.count_nonzero(table["offset"]):
            sequence_ids = table["sequence_id"].to_numpy()
            offsets = table["offset"].to_numpy()

        _, bin_idx, pieces_per_bin = np.unique(
            sequence_ids, return_inverse=True, return_counts=True
        )
        bin_loads = np.bincount(bin_idx, sizes)
        lower_bound = compute_bin_lower_bound(
            np.bincount(sizes, minlength=capacity + 1), dual_function
        )
        has_space = bin_loads[bin_idx] < capacity
        is_open = (
            has_space | (pieces_per_bin[bin_idx] > 2)
            if len(bin_loads) > lower_bound
            else has_space & (bin_idx == bin_loads.argmin())
        )
        input_cols = {
            name: table[name] for name in (*_PIECE_KEY, "length", "partition")
        }
        placement_cols = {
            "number": piece_numbers,
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
        return pa.table(
            input_cols
            | placement_cols
            | {"is_open": is_open, "bound": np.full(len(table), lower_bound)}
        )

    typed_df = pieces_df.withColumns(
        {name: F.col(name).cast("long") for name in ("doc_id", "length")}
    )
    partition_id = bucket(
        num_partitions,
        F.lit(round_idx),
        *(["sequence_id"] if round_idx else _PIECE_KEY),
    )
    bucketed_df = typed_df.withColumns(
        {"piece": F.col("piece").cast("int"), "partition": partition_id}
    )
    groups = bucketed_df.repartitionById(
        min(num_partitions, get_parallelism(pieces_df.sparkSession)), "partition"
    ).groupBy("partition")
    return groups.applyInArrow(
        pack_partition, f"{_PACKED_SCHEMA}, partition int"
    ).withColumn("exchange", F.lit(round_idx))
