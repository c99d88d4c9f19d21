import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from semblance.llm import jobs, periodic_runs
from tests.helpers import final_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_column_by_id,
    make_dirty_df,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every periodic run, using a brute-force search over all periods."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        for i in np.flatnonzero(ends - starts + period >= max(2 * period, min_length)):
            min_periods.setdefault(
                (int(starts[i]), int(ends[i] - starts[i]) + period), period
            )
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def assert_finds_all_runs(
    actual: dict[int, dict], texts: dict[int, str | None], min_length: int = 12
) -> None:
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        words = split_words(texts[doc_id])
        runs = reference_runs(words, min_length)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (row["n_words"], row["collapsed"]) == (
            len(words),
            reference_collapse(words, runs),
        )


def fibonacci_text(steps: int) -> str:
    previous, current = "b ", "a "
    for _ in range(steps):
        previous, current = current, current + previous
    return current


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=7), st.integers(1, 9)),
        max_size=6,
    ),
    st.integers(1, 14),
)
def test_runs_in_repeated_blocks_match_reference(blocks, min_length):
    words = [word for block, repeats in blocks for word in block * repeats]
    starts, ends, periods = periodic_runs._find_batch_runs(
        np.array(words, np.int32), np.array([0, len(words)]), min_length
    )
    assert list(zip(starts, ends - starts, periods)) == reference_runs(
        words, min_length
    )


def test_finds_runs_in_all_short_texts_over_two_word_vocabulary(spark):
    texts = dict(
        enumerate(
            " ".join(words)
            for length in range(11)
            for words in product("ab", repeat=length)
        )
    )
    assert_finds_all_runs(
        collect_by_id(
            periodic_runs.find_runs(make_documents_df(spark, texts), min_length=2)
        ),
        texts,
        2,
    )


def test_finds_runs_in_edge_case_and_repetitive_texts_with_dirty_rows(spark):
    interrupted_repeats = "a b " * 40 + "a " + "a b " * 40
    texts = [
        *EDGE_CASE_TEXTS,
        fibonacci_text(14),
        interrupted_repeats,
        "go " * 11,
        "go " * 12,
        "x " * 30,
    ]
    texts = dict(
        enumerate([*texts, "x\x0b\x0c" * 12, f"{prose(1, 700)} " * 3, "go " * 12])
    )
    assert_finds_all_runs(
        collect_by_id(
            periodic_runs.find_runs(make_dirty_df(make_documents_df(spark, texts)))
        ),
        texts,
    )


@pytest.mark.parametrize("period", [1, 70_001])
def test_long_repetition_is_detected_as_single_run(spark, period):
    pattern = " ".join(f"w{i}" for i in range(period))
    repeats = 300_000 // period
    (row,) = periodic_runs.find_runs(
        make_documents_df(spark, ["first " + f"{pattern} " * repeats + "last"])
    ).collect()
    assert ([tuple(run) for run in row.runs], row.collapsed) == (
        [(1, repeats * period, period)],
        f"first {pattern} last",
    )


def test_empty_input_returns_no_rows(spark):
    assert periodic_runs.find_runs(make_documents_df(spark, [])).count() == 0


def test_texts_are_not_shuffled(spark, data_dir):
    assert "Exchange" not in final_plan(
        periodic_runs.find_runs(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )


def test_job_finds_runs_in_stored_documents(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "doc_id", "text")
    assert_finds_all_runs(collect_by_id(jobs.looping_documents(spark, data_dir)), texts)


def test_collapse_runs_preserves_whitespace_and_columns(spark):
    # Synthetic texts containing periodic runs.
    repetitive_text = " Title\n\n" + "buy now\n" * 8 + "\tthe end " + "ha " * 30 + "\n"
    overlapping_text = " ".join(["a b"] * 7 + ["a b c"] * 5 + ["c"] * 12)
    long_text = " ".join(f"{i}\n" + "again " * 12 for i in range(5000))
    texts = dict(
        enumerate([repetitive_text, overlapping_text, long_text, *EDGE_CASE_TEXTS])
    )
    docs = make_dirty_df(make_documents_df(spark, texts))
    result = periodic_runs.collapse_runs(docs)
    collapsed = {row.doc_id: row.text for row in result.collect()}
    assert result.columns == docs.columns and collapsed.keys() == texts.keys()
    assert collapsed[0] == " Title\n\nbuy now\n\tthe end ha \n"
    assert collapsed[2] == " ".join(f"{i}\nagain " for i in range(5000))
    for doc_id in texts.keys() - {2}:
        words = split_words(texts[doc_id])
        runs = reference_runs(words)
        assert " ".join(split_words(collapsed[doc_id])) == reference_collapse(
            words, runs
        )
        assert runs or collapsed[doc_id] == texts[doc_id]
    assert periodic_runs.collapse_runs(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            "今天" + "非常好。" * 9 + "再见",
            "ha" * 30 + "!\n" + "🙂é" * 7,
            fibonacci_text(11),
            "x" + " " * 40 + "y",
        ],
        [None, ""],
    ],
)
def test_finds_and_collapses_character_level_runs(spark, texts):
    docs = make_documents_df(spark, dict(enumerate(texts)))
    detected = collect_by_id(periodic_runs.find_runs(docs, by_character=True))
    collapsed = collect_by_id(periodic_runs.collapse_runs(docs, by_character=True))
    for doc_id, text in enumerate(texts):
        runs = reference_runs([*(text or "")])
        dropped_indices = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        expected = text and "".join(
            character for i, character in enumerate(text) if i not in dropped_indices
        )
        assert [tuple(run.values()) for run in detected[doc_id]["runs"]] == runs
        assert (detected[doc_id]["collapsed"], collapsed[doc_id]["text"]) == (
            expected or "",
            expected,
        )
