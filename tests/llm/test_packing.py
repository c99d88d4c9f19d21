import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from semblance.llm import jobs, packing
from semblance.llm.vocabulary import DEFAULT_TOKENIZER
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_column_by_id,
    make_dirty_df,
)


def token_ids(texts: dict[int, str | None]) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    encoded = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    return {doc_id: np.array([*ids, 1], "<u4") for doc_id, ids in encoded.items()}


def assert_contiguous_packing(
    pieces: list[dict], tokens_by_doc: dict[int, np.ndarray], length: int
) -> None:
    """Assert that every token is in exactly one piece, pieces are contiguous, and all sequences but the last are full."""
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        doc_tokens = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["offset"]) == (
            doc_offsets[piece["doc_id"]],
            sequence_lengths[piece["sequence_id"]],
        )
        assert piece["doc_tokens"] == len(doc_tokens) and piece["length"] > 0
        checksum = zlib.crc32(piece["ids"]) if "ids" in piece else piece["ids_crc32"]
        assert checksum == zlib.crc32(doc_tokens[piece["start"] :][: piece["length"]])
        doc_offsets[piece["doc_id"]] += piece["length"]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert sequence_lengths == Counter(
        position // length for position in range(doc_offsets.total())
    )


def tokens_by_source(pieces: list[dict]) -> list[Counter]:
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece["sequence_id"]][piece["source"]] += piece["length"]
    return [windows[sequence_id] for sequence_id in range(len(windows))]


@given(
    st.lists(
        st.tuples(st.integers(1, 300), st.integers(1, 10**15)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_scheduling_windows_independently_matches_sequential_schedule(queues, length):
    mixture = packing.Mixture(*zip(*sorted(queues, key=lambda queue: Fraction(*queue))))
    windows = range(-(-sum(mixture.tokens) // length))
    allocations = [*mixture.schedule(windows, length)]
    assert allocations == [
        allocation
        for window in windows
        for allocation in mixture.schedule(range(window, window + 1), length)
    ]
    allocated_tokens = [
        sum(count for queue_id, _, count, *_ in allocations if queue_id == queue)
        for queue in range(len(queues))
    ]
    assert allocated_tokens == [*mixture.tokens]


def test_deficit_accumulates_for_share_below_one_token_per_window():
    allocations = packing.Mixture((10, 990), (1, 99)).schedule(range(100), 10)
    assert [window for queue, _, _, window, _ in allocations if queue == 0] == [
        *range(9, 100, 10)
    ]


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_GROUP_MEMBERS", 2)
    monkeypatch.setattr(packing, "_TOKENS_PER_BUNDLE", 5000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(0, 30_000),
                *[None] * 200,
                *(prose(seed, 40) for seed in range(50)),
            ],
            -9,
        )
    )
    rows = [
        (doc_id, text, None, [None, "", "a", "a", "b", "c"][doc_id % 6], None)
        for doc_id, text in texts.items()
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    packed_df, baseline_df = (
        packing.pack(df, 48) for df in (make_dirty_df(docs_df), docs_df.coalesce(1))
    )
    pieces = packed_df.orderBy("sequence_id", "offset").toArrow().to_pylist()
    assert pieces == baseline_df.orderBy("sequence_id", "offset").toArrow().to_pylist()
    assert_contiguous_packing(pieces, token_ids(texts), 48)

    sequences = collect_by_id(packing.sequences(packed_df, 48), "sequence_id")
    concatenated_ids = b"".join(
        sequences[sequence_id]["ids"] for sequence_id in sorted(sequences)
    )
    assert concatenated_ids.startswith(b"".join(piece["ids"] for piece in pieces))


def test_explicit_weights_apply_until_source_is_exhausted(spark):
    docs_df = make_documents_df(spark, [prose(seed, 100) for seed in range(60)])
    windows = tokens_by_source(
        packing.pack(docs_df, 100, {"s0": 0.7, "s1": 0.2, None: 0.1})
        .toArrow()
        .to_pylist()
    )
    exhausted_index = next(i for i, window in enumerate(windows) if window["s0"] < 70)
    assert exhausted_index > 30 and all(
        window == {"s0": 70, "s1": 20, "s2": 10} for window in windows[:exhausted_index]
    )
    assert windows[exhausted_index + 1] in ({"s1": 66, "s2": 34}, {"s1": 67, "s2": 33})
    with pytest.raises(ValueError, match="no weight"):
        packing.pack(docs_df, 100, {"s0": 1})


@pytest.mark.parametrize("sources, length", [(100, 400), (5000, 1000)])
def test_preserves_proportions_with_many_sources(spark, sources, length):
    texts = {
        doc_id: prose(doc_id, 8 + doc_id % 7 if sources == 100 else doc_id % 3)
        for doc_id in range(5000)
    }
    docs_df = spark.createDataFrame(
        [
            (doc_id, text, None, str(doc_id % sources), 0)
            for doc_id, text in texts.items()
        ],
        DOCUMENTS_SCHEMA,
    )
    pieces = packing.pack(docs_df, length).toArrow().to_pylist()
    assert_contiguous_packing(pieces, token_ids(texts), length)
    token_counts = np.array(
        [
            [window[str(source)] for source in range(sources)]
            for window in tokens_by_source(pieces)
        ]
    )
    running_totals = token_counts.cumsum(axis=0)
    assert (
        np.abs(
            running_totals
            - np.outer(
                running_totals.sum(axis=1), running_totals[-1] / token_counts.sum()
            )
        ).max()
        < 4
    )


def test_larger_quantum_reduces_splits_and_preserves_source_proportions(spark):
    texts = {doc_id: prose(doc_id, 20 + 20 * (doc_id % 3)) for doc_id in range(300)}
    fine_pdf, coarse_pdf = (
        packing.pack(make_documents_df(spark, texts), 64, quantum=quantum)
        .toArrow()
        .to_pandas()
        for quantum in (1, 32)
    )
    assert len(coarse_pdf) < 0.8 * len(fine_pdf)
    concatenated_ids = (
        coarse_pdf.sort_values("start").groupby("doc_id")["ids"].agg(b"".join)
    )
    assert concatenated_ids.to_dict() == {
        doc_id: ids.tobytes() for doc_id, ids in token_ids(texts).items()
    }

    coarse_pdf = coarse_pdf.sort_values(["sequence_id", "offset"])
    lengths_by_window = coarse_pdf.groupby("sequence_id")["length"]
    assert (lengths_by_window.cumsum() - coarse_pdf["length"]).equals(
        coarse_pdf["offset"]
    )
    assert (
        lengths_by_window.sum().max() == 64
        and (lengths_by_window.sum() < 64).sum() <= 3
    )
    running_totals = (
        coarse_pdf.pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
        .cumsum()
        .to_numpy()
    )
    assert (
        np.abs(
            running_totals
            - np.outer(
                running_totals.sum(axis=1),
                running_totals[-1] / running_totals[-1].sum(),
            )
        ).max()
        < 2 * 32
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 1, 2, b"bbbbcccc"), (0, 0, 1, b"aaaa"), (1, 0, 2, b"ddddeeee")]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    padded = {
        sequence_id: row["ids"]
        for sequence_id, row in collect_by_id(
            packing.sequences(pieces_df, 4, pad_id=7), "sequence_id"
        ).items()
    }
    assert padded == {0: b"aaaabbbbcccc\7\0\0\0", 1: b"ddddeeee"}


def test_empty_input_returns_no_rows(spark):
    assert packing.pack(make_documents_df(spark, [])).count() == 0


def test_job_packs_all_tokens_and_preserves_source_proportions(spark, data_dir):
    pieces = jobs.packed_documents(spark, data_dir).toArrow().to_pylist()
    assert_contiguous_packing(
        pieces,
        token_ids(read_column_by_id(data_dir, "documents", "doc_id", "text")),
        2048,
    )
    windows = tokens_by_source(pieces)
    source_totals = sum(windows, Counter())
    for source, token_count in source_totals.items():
        assert all(
            abs(window[source] - 2048 * token_count / source_totals.total()) < 4
            for window in windows[:-1]
        )
