"""Find spans of text that repeat the same few words, as generated or scraped text does when it loops.

A *run* is a maximal span of words that has a smallest period q and is at least 2q long. Runs are found with the
dictionary of basic factors (Karp, Miller and Rosenberg 1972), which assigns an integer name to every span of
1, 2, 4, ... words so that equal spans have equal names. A run with a period from L to 2L - 1 starts with a factor of
L words that recurs one period later. A factor's occurrences at those distances overlap, so they form one arithmetic
progression, and a few numbers describe all of its candidate periods. A text of n words takes O(log n) sorts, however
repetitive it is.

Runs never cross documents, so texts are searched in batches within each partition, without a shuffle. For scripts
that have no spaces between words, and for repetition within a word, each code point can be treated as a word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semblance.functions.arrow import from_pairs, repeat_with_index
from semblance.llm.buffers import (
    split_batches_by_bytes,
    cut,
    flatten_bytes,
    lengths_to_offsets,
    find_equal_runs,
)
from semblance.llm.corpus import (
    merge_spans,
    collect_spans,
    select_texts,
    apply_span_edits,
)
from semblance.steps import saved

_SEARCH_BATCH_SIZE = 1 << 18
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_RESULT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_runs(
    docs: DataFrame, min_length: int = 12, by_character: bool = False
) -> DataFrame:
    """Return each document's ``n_words``, its ``runs`` of at least ``min_length`` words, and its ``collapsed`` text.

    Words are split on ASCII whitespace and indexed from 0. A run has a ``start``, a ``length`` and a ``period``; runs
    may overlap, and are sorted by start and then by period. ``collapsed`` drops the words after the first period of
    each run and joins the rest with single spaces. With ``by_character``, the words are code points, including
    whitespace, and are joined without a separator.

    A null or empty text has no runs and an empty ``collapsed``, and empty input returns no rows. A long text is
    searched whole, using about 200 bytes of memory per word. The usual ``doc_id`` requirements apply; other columns
    are ignored.
    """
    tokenize, separator = (_split_characters, "") if by_character else (_split, " ")

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _SEARCH_BATCH_SIZE):
            words, offsets = tokenize(batch["text"])
            starts, ends, periods = _find_batch_runs(
                words.indices.to_numpy(), offsets, min_length
            )
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            fields = {
                "start": starts - offsets[text_indices],
                "length": ends - starts,
                "period": periods,
            }
            runs = from_pairs(
                text_indices,
                pa.StructArray.from_arrays(fields.values(), [*fields]),
                len(batch),
            )
            collapsed = pc.binary_join(
                _remove_word_spans(words, offsets, starts + periods, ends), separator
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets),
                    "runs": runs,
                    "collapsed": collapsed,
                }
            )

    return select_texts(docs).mapInArrow(search_batches, _RESULT_SCHEMA)


def collapse_runs(
    docs: DataFrame, min_length: int = 12, by_character: bool = False
) -> DataFrame:
    """Truncate every run to its first period, preserving text formatting and all columns.

    The remaining words are those of ``collapsed``, but each keeps its leading whitespace, so line breaks are preserved
    and a text without runs, including null, is unchanged. An ``n_chars`` column is updated to match the text. Long
    texts, empty input and ids are handled as in ``find_runs``.
    """

    def remove_spans(text: Column, spans: Column) -> Column:
        def slice_between_spans(words: Column) -> Column:
            starts = F.array_prepend(spans["end"], 0)
            ends = F.array_append(spans["start"], F.size(words).cast("long"))
            return F.flatten(
                F.zip_with(
                    starts,
                    ends,
                    lambda start, end: F.slice(words, start + 1, end - start),
                )
            )

        # Pass the words as a lambda argument so that the text is split once rather than once per span.
        words = F.array(F.split(text, "" if by_character else _WORD_END))
        return F.array_join(F.transform(words, slice_between_spans)[0], "")

    runs = find_runs(docs, min_length, by_character).select("doc_id", F.inline("runs"))
    repeated_spans = runs.selectExpr(
        "doc_id", "start + period AS start", "start + length AS end"
    )
    return apply_span_edits(
        docs, saved(collect_spans(merge_spans(repeated_spans)), "runs"), remove_spans
    )


class _Factors(NamedTuple):
    """One level of the dictionary: the factors of ``length`` words that occur more than once in their text.

    ``places`` holds their start positions, sorted by name and then by position, and ``names`` the name of each.
    """

    length: int
    places: np.ndarray
    names: np.ndarray

    @classmethod
    def named(cls, length: int, positions: np.ndarray, keys: np.ndarray) -> "_Factors":
        """Name the repeated factors, given integer keys of their contents. Equal keys must be in position order."""
        order = np.argsort(keys, kind="stable")
        _, counts = find_equal_runs(keys[order])
        names = np.repeat(np.arange(np.count_nonzero(counts > 1)), counts[counts > 1])
        return cls(length, positions[order[np.repeat(counts > 1, counts)]], names)

    def doubled(self, num_words: int) -> "_Factors":
        """Build the next dictionary level over ``num_words`` words. A factor can recur only if both halves do."""
        name_at = np.full(num_words, -1)
        name_at[self.places] = self.names
        right_names = name_at[self.places + self.length]
        both_recur = right_names >= 0
        return self.named(
            2 * self.length,
            self.places[both_recur],
            self.names[both_recur] * num_words + right_names[both_recur],
        )

    def mirrored(self, num_words: int) -> "_Factors":
        """Return the same level for the reversed word sequence."""
        return _Factors(
            self.length, num_words - self.length - self.places[::-1], -self.names[::-1]
        )

    def beginnings(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and periods at which a factor recurs but the preceding word does not.

        Periods are in ``[length, 2 * length)``. All occurrences in a progression except the first follow the same
        word, so one comparison covers all of them.
        """
        keys = self.names * 3 * len(words) + self.places
        candidates = np.flatnonzero(np.diff(keys) < 2 * self.length)
        lo, hi = (
            np.searchsorted(keys, keys[candidates] + distance)
            for distance in (self.length, 2 * self.length)
        )
        candidates, lo, hi = candidates[lo < hi], lo[lo < hi], hi[lo < hi]
        starts = self.places[candidates]
        nearest = self.places[lo]
        farthest = self.places[hi - 1]
        step = (farthest - nearest) // np.maximum(hi - lo - 1, 1)

        skip_first = words[nearest - 1] == words[starts - 1]
        period_counts = (
            np.where(words[farthest - 1] == words[starts - 1], 1, hi - lo) - skip_first
        )
        progression, term = repeat_with_index(period_counts)
        return (
            starts[progression],
            (nearest - starts + skip_first * step)[progression]
            + term * step[progression],
        )


def _find_batch_runs(
    words: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the starts, ends and periods of the runs in concatenated texts, sorted by start and then by period."""
    # Give each text disjoint word ids and separate texts with unique sentinels, so no factor or run crosses texts.
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    sentinel_positions = offsets + np.arange(len(offsets))
    words = np.insert(
        text_indices * len(words) + words, offsets, -1 - np.arange(len(offsets))
    )
    runs_by_level = [np.empty((3, 0), np.int64)]
    factors = _Factors.named(1, np.arange(len(words)), words)
    while len(factors.places):
        candidates = starts, ends, periods = _extend_candidate_runs(factors, words)
        runs_by_level.append(
            candidates[:, ends - starts >= np.maximum(2 * periods, min_length)]
        )
        factors = factors.doubled(len(words))

    # Deduplicate spans found again at multiples of their period. Periods ascend, so the first is the smallest.
    runs = np.concatenate(runs_by_level, axis=1)
    runs = runs[:, np.unique(runs[0] * len(words) + runs[1], return_index=True)[1]]
    runs[:2] -= np.searchsorted(sentinel_positions, runs[0])
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _extend_candidate_runs(factors: _Factors, words: np.ndarray) -> np.ndarray:
    """Return the start, end and period of each maximal candidate span at one level, sorted by period.

    Ends are found by reading the same progressions in reverse. Spans with the same period never contain each other,
    so the n-th start of a period pairs with its n-th end.
    """
    starts, periods = factors.beginnings(words)
    reverse_starts, end_periods = factors.mirrored(len(words)).beginnings(words[::-1])
    order = np.lexsort((starts, periods))
    end_order = np.lexsort((-reverse_starts, end_periods))
    return np.stack(
        [starts[order], len(words) - reverse_starts[end_order], periods[order]]
    )


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning the dictionary-encoded words and each text's offsets into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_word).dictionary_encode(),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def _split_characters(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Like ``_split``, but split into code points, which start at every byte that is not a UTF-8 continuation byte."""
    data, offsets = flatten_bytes(texts)
    starts = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    return cut(data, starts).cast(pa.string()).dictionary_encode(), np.searchsorted(
        starts, offsets
    )


def _remove_word_spans(
    words: pa.DictionaryArray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return each text's words with the given spans removed."""
    coverage = np.cumsum(
        np.bincount(starts, minlength=len(words) + 1)
        - np.bincount(ends, minlength=len(words) + 1)
    )
    keep_mask = coverage[:-1] == 0
    return pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets],
        words.filter(keep_mask).dictionary_decode(),
    )
