from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from semblance.llm import chunking
from semblance.llm.buffers import flatten_bytes
from semblance.llm.fingerprints import containment, fingerprint
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, prose, make_dirty_df


def reference_chunks(text: str | None, typical: int = 64) -> list[bytes]:
    """Split text using a byte-by-byte reference implementation of normalised Gear chunking."""
    data, chunks, start = (text or "").encode(), [], 0
    while start < len(data):
        rolling_hash = 0
        for size, byte in enumerate(data[start : start + 4 * typical], 1):
            rolling_hash = (2 * rolling_hash + int(chunking._GEAR[byte])) % 65536
            if start + size == len(data) or data[start + size] & 0xC0 != 0x80:
                end = start + size
                if (
                    size >= typical // 4
                    and rolling_hash < (0.5 if size <= typical else 2) * 65536 / typical
                ):
                    break
        chunks.append(data[start:end])
        start = end
    return chunks


def test_chunks_match_rolling_hash_reference():
    texts = [prose(0, 3000), *EDGE_CASE_TEXTS, prose(1, 500)]
    data, offsets = flatten_bytes(pa.array(texts))
    boundaries, cumulative_counts = chunking.Chunker(64).cut(data, offsets)
    chunks = [data[start:end].tobytes() for start, end in pairwise(boundaries)]
    assert [chunks[start:end] for start, end in pairwise(cumulative_counts)] == [
        *map(reference_chunks, texts)
    ]
    assert (
        56
        < np.mean(
            [len(chunk.decode().encode()) for chunk in chunks[: cumulative_counts[1]]]
        )
        < 90
    )


def test_containment_is_fraction_of_bytes_in_shared_chunks(spark):
    text = prose(0, 2000)
    other_text = prose(1, 2000)
    long_text = prose(2, 100_000)
    pairs = [
        (text, text),
        (text, "shifted " + text),
        (text, other_text + text + other_text),
        (text + other_text, text),
        (text, other_text),
    ]
    pairs += [
        (None, ""),
        ("", "a"),
        ("a", None),
        (long_text + "!", long_text),
        *((edge_case, edge_case) for edge_case in EDGE_CASE_TEXTS),
    ]
    pairs_df = spark.createDataFrame(pairs, "part string, whole string")
    scores = [
        row[0]
        for row in pairs_df.select(
            containment(fingerprint("part"), fingerprint("whole"))
        ).collect()
    ]
    assert scores[:8] == pytest.approx([1, 1, 1, 0.5, 0, 1, 0, 0], abs=0.03)
    for (part, whole), score in zip(pairs, scores):
        if part_chunks := set(reference_chunks(part)):
            assert score == sum(
                map(len, part_chunks & set(reference_chunks(whole)))
            ) / sum(map(len, part_chunks))


def test_fingerprints_are_independent_of_adjacent_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *reversed(EDGE_CASE_TEXTS)]
    fingerprints = {
        tuple(row)
        for row in make_dirty_df(make_documents_df(spark, texts))
        .select("text", fingerprint("text"))
        .collect()
    }
    assert (
        len(fingerprints)
        == len(EDGE_CASE_TEXTS)
        == len({value for _, value in fingerprints}) + 1
    )
    assert {(None, ""), ("", "")} <= fingerprints


def test_empty_input_returns_no_rows(spark):
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []
