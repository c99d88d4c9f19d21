import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from semblance.llm import best_fit, jobs, packing
from semblance.llm.bin_bounds import (
    dual_feasible_functions,
    compute_bin_lower_bound,
    select_best_dual_function,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_column_by_id,
    make_dirty_df,
)
from tests.llm.test_packing import token_ids


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Run best-fit packing with a linear scan over the bins and return each bin's load."""
    bin_loads = []
    for size in sizes:
        candidate_bins = [
            bin_index
            for bin_index, load in enumerate(bin_loads)
            if load + size <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += size
        else:
            bin_loads.append(size)
    return bin_loads


@cache
def optimal_bin_count(sizes: tuple[int, ...], capacity: int, room: int = 0) -> int:
    """Find the minimum number of additional bins by exhaustive search, given ``room`` free space in the open bin."""
    bin_counts = (
        (size > room)
        + optimal_bin_count(
            sizes[:i] + sizes[i + 1 :],
            capacity,
            (capacity if size > room else room) - size,
        )
        for i, size in enumerate(sizes)
    )
    return min(bin_counts, default=0)


def lower_bound(sizes: list[int], capacity: int) -> int:
    counts = np.bincount(np.array(sizes, int), minlength=capacity + 1)
    return compute_bin_lower_bound(counts, select_best_dual_function(counts))


def validate_sequence_lengths(pieces: list[dict], capacity: int) -> Counter:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence lengths."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return sequence_lengths


def assert_splits_only_oversized_documents(
    pieces: list[dict], texts: dict[int, str | None], capacity: int
) -> None:
    expected = []
    for doc_id, ids in token_ids(texts).items():
        ids[-1] = 0
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(tokens := ids[start : start + capacity]),
                    zlib.crc32(tokens),
                )
            )
    checksums = [
        zlib.crc32(piece["ids"]) if "ids" in piece else piece["ids_crc32"]
        for piece in pieces
    ]
    actual = [
        (piece["doc_id"], piece["piece"], piece["start"], piece["length"])
        for piece in pieces
    ]
    assert sorted(
        (*piece, checksum) for piece, checksum in zip(actual, checksums)
    ) == sorted(expected)


def lengths(spark, sizes, num_partitions: int = 3):
    rows = [(doc_id, 0, int(size)) for doc_id, size in enumerate(sizes)]
    return spark.createDataFrame(
        rows, "doc_id long, piece int, length long"
    ).repartition(num_partitions)


@pytest.mark.parametrize("capacity", [1, 2, 3, 10, 31, 64, 2048])
def test_dual_feasible_functions_are_monotonic_and_superadditive(capacity):
    mapped = dual_feasible_functions(capacity)
    assert (
        (mapped[:, 0] == 0).all()
        and (np.diff(mapped) >= 0).all()
        and (mapped[:, -1] > 0).all()
    )
    for size in range(1, capacity + 1):
        assert (mapped[:, [size]] + mapped[:, :-size] <= mapped[:, size:]).all()


@given(st.lists(st.integers(1, 20), max_size=8))
def test_optimum_is_between_lower_bound_and_best_fit_decreasing(sizes):
    sizes = sorted(sizes, reverse=True)
    bin_ids, _ = best_fit.best_fit(np.array(sizes), 20)
    assert (
        lower_bound(sizes, 20)
        <= optimal_bin_count(tuple(sizes), 20)
        <= len(set(bin_ids))
    )


@pytest.mark.parametrize("size, per_bin", [(51, 1), (34, 2), (26, 3)])
def test_lower_bound_accounts_for_unusable_capacity(size, per_bin):
    assert lower_bound([size] * 60, 100) == 60 // per_bin


@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_best_fit_matches_linear_scan_reference(sizes):
    bin_loads = np.bincount(best_fit.best_fit(np.array(sizes), 50)[0], sizes)
    assert sorted(bin_loads[bin_loads > 0]) == sorted(reference_best_fit(sizes, 50))


def test_exchange_rounds_remove_most_excess_sequences_regardless_of_partitioning(spark):
    sizes = np.random.default_rng(0).integers(20, 81, 3000)
    packed = best_fit.pack_pieces(lengths(spark, sizes), 100, partition_pieces=100)
    pieces = packed.pieces.toArrow().to_pylist()
    certificates = packed.certificates.collect()
    initial_count = sum(row.sequences for row in certificates if row.exchange == 0)
    reference_count = len(reference_best_fit(sorted(sizes, reverse=True), 100))
    assert sorted(piece["doc_id"] for piece in pieces) == list(range(len(sizes)))
    assert all(row.sequences >= row.lower_bound for row in certificates)
    assert (
        len(validate_sequence_lengths(pieces, 100)) - reference_count
        < (initial_count - reference_count) / 2
    )
    repacked_df = best_fit.pack_pieces(
        lengths(spark, sizes, 7), 100, partition_pieces=100
    ).pieces
    assert sorted(repacked_df.collect()) == sorted(packed.pieces.collect())


def test_optimal_partitions_carry_over_at_most_one_sequence_each(spark):
    packed = best_fit.pack_pieces(
        lengths(spark, [10] * 1000), 100, partition_pieces=100
    )
    first_round, second_round = (
        packed.certificates.filter(f"exchange = {exchange}").collect()
        for exchange in (0, 1)
    )
    assert len(first_round) == 10 and all(
        row.sequences == row.lower_bound for row in first_round
    )
    assert sum(row.sequences for row in second_round) <= 10
    assert (
        len(validate_sequence_lengths(packed.pieces.toArrow().to_pylist(), 100))
        == packed.lower_bound
        == 100
    )


def test_packs_edge_case_and_long_texts_from_dirty_input(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
                "a " * 127,
                prose(0, 30_000),
                *["same"] * 50,
            ]
        )
    )
    pieces_df = best_fit.pack(
        make_dirty_df(make_documents_df(spark, texts)), capacity=64
    ).pieces
    assert_splits_only_oversized_documents(
        pieces := pieces_df.toArrow().to_pylist(), texts, 64
    )
    sequence_lengths = {
        row.sequence_id: row.n_tokens
        for row in packing.sequences(pieces_df, 64).collect()
    }
    assert sequence_lengths == validate_sequence_lengths(pieces, 64)


def test_empty_input_returns_no_rows(spark):
    pieces_df, bound, certificates_df = best_fit.pack(make_documents_df(spark, []))
    assert (pieces_df.count(), bound, certificates_df.count()) == (0, 0, 0)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="from 1 to 100"):
        best_fit.pack_pieces(lengths(spark, [101]), 100)


def test_job_matches_single_node_packing_efficiency(spark, data_dir):
    pieces = jobs.best_fit_sequences(spark, data_dir).toArrow().to_pylist()
    assert_splits_only_oversized_documents(
        pieces, read_column_by_id(data_dir, "documents", "doc_id", "text"), 2048
    )
    reference_count = len(
        reference_best_fit(
            sorted((piece["length"] for piece in pieces), reverse=True), 2048
        )
    )
    assert len(validate_sequence_lengths(pieces, 2048)) <= 1.001 * reference_count
