import random
import re
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest

from semblance.llm import jobs, suffix_dedup
from semblance.llm.records import Records
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_column_by_id,
    make_dirty_df,
)


def brute_force_dedup(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = spans, bytes(
            compress(data, (not flag for flag in duplicate_mask))
        )
    return result


def assert_equals_brute_force(docs, texts, length):
    result = collect_by_id(suffix_dedup.remove_repeats(docs, length))
    actual = {
        doc_id: ([(span["start"], span["end"]) for span in row["spans"]], row["kept"])
        for doc_id, row in result.items()
    }
    assert actual == brute_force_dedup(texts, length)


@pytest.mark.parametrize("length", [1, 9, 15, 16])
def test_removes_overlapping_repeats_over_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("a\0", k=rng.randrange(120)))
        for doc_id in range(150)
    }
    assert_equals_brute_force(make_documents_df(spark, texts), texts, length)


def test_handles_edge_cases_long_texts_and_high_frequency_passage(spark):
    long_text = prose(0, 60_000)
    shared_passage = prose(1, 20)
    digits = "".join(map(str, range(100, 140)))
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"<{text}>" for text in EDGE_CASE_TEXTS),
        *EDGE_CASE_TEXTS,
    ]
    texts += [long_text, "x" + long_text[:200_000] + "y" + long_text[200_001:]]
    texts += [
        digits,
        f"({digits[:49]})",
        f"[{digits[5:55]}]",
        digits[:25],
        digits[25:50],
        prose(2, 30) * 3,
    ]
    texts += [
        f"{prose(seed, 9)} {shared_passage} {prose(-seed, 9)}"
        for seed in range(10, 400)
    ]
    texts = dict(enumerate(texts, -5)) | {
        -(2**63): shared_passage,
        2**63 - 1: long_text[:70],
    }
    assert_equals_brute_force(make_dirty_df(make_documents_df(spark, texts)), texts, 50)


def test_strip_repeats_preserves_schema_and_character_boundaries(spark):
    passage = "".join(map(str, range(100, 130)))
    docs = make_dirty_df(
        make_documents_df(
            spark,
            [passage + "é", "new " + passage + "è end", passage, None, "", "short"],
        )
    )
    stripped = suffix_dedup.strip_repeats(docs)
    assert stripped.dtypes == docs.dtypes
    result = {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in collect_by_id(stripped).items()
        if row[CONFLICTING_COLUMNS[0]] == "extra"
    }
    assert result == {
        0: (passage + "é", 91),
        1: ("new  end", 8),
        3: (None, None),
        4: ("", 0),
        5: ("short", 5),
    }


def test_empty_input_returns_no_rows(spark):
    assert suffix_dedup.remove_repeats(make_documents_df(spark, [])).count() == 0


def test_records_round_trip_boundary_values():
    bounds = [
        (0, 1),
        (-1, 255),
        (-(2**63), 2**63 - 1),
        (7, 7),
        (10**12, 10**12 + 70_000),
    ]
    layout = Records(*bounds)
    fields = [np.array([low, high, low]) for low, high in bounds]
    packed = pa.chunked_array([layout.pack([1, 0, 2], *fields)])
    assert np.array_equal(layout.unpack(packed), fields)
    assert layout.counts(packed).tolist() == [1, 0, 2]


def test_job_matches_brute_force(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: (
            size := len((texts[doc_id] or "").encode()),
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in brute_force_dedup(texts, 50).items()
    }
    assert {
        row[0]: row[1:] for row in jobs.repeated_passages(spark, data_dir).collect()
    } == expected
