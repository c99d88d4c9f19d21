"""Apply a BPE tokenizer from the ``tokenizers`` library in Spark tasks, encoding each distinct word only once."""

import os
import re
from collections.abc import Callable
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from semblance.llm.buffers import cut, flatten_bytes, mix64, lengths_to_offsets
from semblance.session import ship_package

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MAX_FILE_BYTES = 64 << 20
_MAX_CACHED_WORDS = 1 << 20
_CACHED_BYTES = 24
_WHITESPACE = " \t\n\r"
_LETTERS = "".join(
    chr(code) for code in [*range(128), *range(0xC0, 0x100)] if chr(code).isalpha()
)
_IS_WHITESPACE = np.isin(np.arange(256), [*_WHITESPACE.encode()])
_IS_PUNCTUATION = np.isin(np.arange(256), [*b"!\"#$%&'()*+,-./:;?@"])
_IS_LETTER_END_BYTE = np.isin(
    np.arange(256), [letter.encode()[-1] for letter in _LETTERS]
)
# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_END_WHITESPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])
_PROBE_TEXT = "It's  2 o'clock.\n\n Été, NAÏVE e\u0301\u00a0 \u2003x.. y,\r\n\tz \n"


def load_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Callable[[], "Vocabulary"]:
    """Broadcast a tokenizer and return a getter for tasks. ``path`` defaults to ``DEFAULT_TOKENIZER`` in TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer")
    ship_package(spark)
    definition = spark.sparkContext.broadcast(file.read_bytes())
    _parse_vocabulary(definition.value)
    return lambda: _parse_vocabulary(definition.value)


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct offsets of all text and word boundaries. No token crosses these offsets.

    A word boundary is the start of a whitespace run, or common punctuation that follows a Latin letter.
    """
    # All boundary characters have lower byte values than the letters.
    candidates = np.flatnonzero(data[1:] < ord("A")) + 1
    current_byte = data[candidates]
    prev_byte = data[candidates - 1]
    prev2_byte = data[candidates - 2]
    follows_word = np.where(
        prev_byte < 128, prev_byte > 32, ~_MAY_END_WHITESPACE[prev2_byte]
    )
    follows_letter = _IS_LETTER_END_BYTE[prev_byte] & (
        (prev_byte < 128) | (prev2_byte == 0xC3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        _IS_WHITESPACE[current_byte] & follows_word
        | _IS_PUNCTUATION[current_byte] & follows_letter
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Vocabulary:
    """Tokenizer wrapper that matches the library's encoding (without special tokens, truncation or padding) and decoding.

    The tokenizer must pre-tokenize text into words before applying merges, as byte-level and end-of-word BPE do.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self._cache = np.zeros((_MAX_CACHED_WORDS, 2, _CACHED_BYTES), np.uint8)

        # Fast path: a word of Latin letters is normalized per character and never split, so BPE can run on it directly.
        prefix_chars = "".join(
            char for char in _WHITESPACE if len(self._split(char + "a")) == 1
        )
        self._is_plain = re.compile(
            f"(?:{'|'.join(prefix_chars)})?[{_LETTERS}]+"
        ).fullmatch
        self._spelling = {
            ord(char): self._split(char + "a")[0][:-1]
            for char in prefix_chars + _LETTERS
        }
        self._merge = self._tokenizer.model.tokenize
        probe = _PROBE_TEXT + "".join(
            f"{token.content} x "
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if self.encode(*flatten_bytes(pa.array([probe])))[
            0
        ].tolist() != self._library_ids(probe):
            raise ValueError(
                "this tokenizer does not encode words independently of each other"
            )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode all texts in a UTF-8 buffer. Return a flat array of token ids and each text's offsets into it."""
        boundaries = find_word_boundaries(data, offsets)
        words = cut(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(self.id_type),
            word_offsets[np.searchsorted(boundaries, offsets)] // self.id_type.itemsize,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, preserving special tokens and nulls."""
        if self._tokenizer.decoder is None:
            ids = pa.concat_arrays([ids])
            tokens = type(ids).from_arrays(
                ids.offsets, self._tokens.take(ids.values), mask=ids.is_null()
            )
            return pc.binary_join(tokens, " ")
        texts = self._tokenizer.decode_batch(
            [token_ids or [] for token_ids in ids.to_pylist()],
            skip_special_tokens=False,
        )
        return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words as packed token ids. Short words are stored in a direct-mapped cache indexed by hash."""
        keys = _to_fixed_width(words)
        slots = (
            reduce(lambda acc, chunk: mix64(acc + chunk), keys.view(np.uint64).T, 0)
            % _MAX_CACHED_WORDS
        )
        cache_entries = self._cache.take(slots.astype(np.intp), axis=0)
        misses = np.flatnonzero(
            (cache_entries[:, 0].view(np.uint64) != keys.view(np.uint64)).any(axis=1)
        )
        sizes = cache_entries[:, 1, -1]
        cached_ids = cut(
            cache_entries[:, 1][
                np.arange(_CACHED_BYTES, dtype=np.uint8) < sizes[:, None]
            ],
            lengths_to_offsets(sizes),
        )

        uncached_words = (
            word.decode(errors="replace")
            for word in words.take(misses).to_numpy(zero_copy_only=False)
        )
        id_lists = pa.array(
            map(self._word_ids, uncached_words),
            pa.list_(pa.from_numpy_dtype(self.id_type)),
        )
        computed_ids = cut(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())
        new_entries = np.stack([keys[misses], _to_fixed_width(computed_ids)], axis=1)
        is_cacheable = (new_entries[:, :, -1] < _CACHED_BYTES).all(axis=1)
        self._cache[slots[misses[is_cacheable]]] = new_entries[is_cacheable]

        source_indices = np.arange(len(words))
        source_indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, computed_ids]).take(source_indices)

    def _word_ids(self, word: str) -> list[int]:
        if self._is_plain(word):
            return [token.id for token in self._merge(word.translate(self._spelling))]
        return self._library_ids(word)

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _to_fixed_width(strings: pa.Array) -> np.ndarray:
    """Truncate or zero-pad each string to a fixed-width row. The last byte holds its length, capped at the row width."""
    data, offsets = flatten_bytes(strings)
    lengths = np.minimum(np.diff(offsets), _CACHED_BYTES).astype(np.uint8)
    rows = sliding_window_view(np.pad(data, (0, _CACHED_BYTES)), _CACHED_BYTES)[
        offsets[:-1]
    ]
    rows *= np.arange(_CACHED_BYTES, dtype=np.uint8) < lengths[:, None]
    rows[:, -1] = lengths
    return rows


@lru_cache(maxsize=1)
def _parse_vocabulary(definition: bytes) -> Vocabulary:
    return Vocabulary(definition)
