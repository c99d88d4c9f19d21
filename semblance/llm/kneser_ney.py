"""Interpolated modified Kneser-Ney language models (Chen and Goodman 1998), one per language, as a Spark table.

The model is a table of n-gram counts. Documents are scored by joining their n-grams with that table, shard by shard,
and interpolating the results. A training document can have its own counts subtracted first. That gives its exact
leave-one-out perplexity, so no document has to be held out of training to get an unbiased score.

Text is tokenized on whitespace, preserving case and punctuation. Each (language, n-gram) pair is a 64-bit hash key.
Document ids must be unique, which ``corpus.deduplicate_by_id`` ensures.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from semblance.broadcasts import broadcast_scope, share
from semblance.functions.arrow import repeat_with_index, slice_batches
from semblance.functions.hashing import bucket
from semblance.llm.buffers import (
    split_batches_by_bytes,
    factorize,
    hash_words,
    mix64,
    lengths_to_offsets,
    deterministic_uint64s,
    find_equal_runs,
    split_words,
)
from semblance.llm.count_tables import (
    SCHEMA,
    Rows,
    encode_shard,
    decode_counts,
    decode_shard,
    find,
    lookup_counts,
    decode_numbers,
    pack,
    rank_keys,
    assign_shards,
    stack_counts,
    sum_by_key,
    sum_by_group,
)
from semblance.llm.records import bucket_order
from semblance.llm.stored_shards import BAND, StoredShards, split_into_bands, map_shards
from semblance.scratch import new_folder
from semblance.steps import IntermediateTables, saved

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BEGIN, _END = deterministic_uint64s("text marks", 2)

# Each n-gram stores its count (raw at the highest order, continuation count at lower orders) and the four values of
# ``_to_context_counts`` for its followers. Each (language, order) pair has a key for its ``_to_counts_of_counts``.
_COUNT_WIDTH = 5

# A chunk is one row of dictionary-encoded documents. It looks up each distinct n-gram once, which avoids key skew.
_CHUNK_SCHEMA = "doc_id array<long>, lang array<string>, copies array<long>, n_words array<long>, vocabulary binary, words binary"
_PARTIAL_COUNTS_SCHEMA = f"{SCHEMA}, is_word boolean"
_LOOKUP_RESULTS_SCHEMA = "chunk long, place long, small binary, large binary"
_SCORES_SCHEMA = "doc_id long, lang string, n_words long, perplexity double, word_perplexity double, repetition double"
_CHUNK_BYTES = 1 << 21
_WORDS_PER_SHARD = 1 << 18
_KEYS_PER_SHARD = 1 << 20
_SHARDS_PER_TASK = 4

# Large corpora are counted and scored in at most this many rounds. Each frees its files before the next starts.
_MOST_TURNS = 8
_SHARDS_PER_TURN = 16
_BYTES_PER_TURN = 1 << 27

# Counts from earlier rounds take up storage, so each round handles this fraction of the previous round's shard count.
_TAPER = 0.85

# A batch of this many words fits in the CPU cache, whereas a whole chunk does not.
_WORDS_PER_BATCH = 1 << 15

_MAX_KEY_FREQUENCY = 1 << 15
_BLOOM_SHIFTS = (0, 6, 12)
_MAX_BLOOM_WORDS = 1 << 22


class Model(NamedTuple):
    """Sharded n-gram counts in ``count_tables`` format, stored as one ``encode_shard`` row per non-empty shard."""

    counts: StoredShards
    shards: int
    min_vocabulary: int

    def read(self, shard: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a shard's sorted keys and their counts, or nothing if it is empty. Runs inside a task."""
        return (decode_shard(row, _COUNT_WIDTH) for row in self.counts.rows(shard))


def train(
    docs: DataFrame,
    order: int = 3,
    min_vocabulary: int = 1,
    kept_in: IntermediateTables | None = None,
) -> Model:
    """Train one model per ``lang`` on all words of the documents. Its files persist unless scoped to ``kept_in``.

    The lowest order backs off to a uniform distribution over all known words plus one unknown word. A small corpus
    would give unknown words too much probability, so the vocabulary size is taken to be at least ``min_vocabulary``.
    A null ``lang`` is treated as a language too.
    """
    if order < 1 or min_vocabulary < 1:
        raise ValueError("the order and the vocabulary must be positive")
    spark = docs.sparkSession
    with IntermediateTables(spark, "kneser-ney") as steps:

        def merge_and_write(parts: DataFrame, groups: int) -> StoredShards:
            return StoredShards.write(
                _repartition_and_group(parts, groups).applyInArrow(
                    _merge_partial_counts, _PARTIAL_COUNTS_SCHEMA
                ),
                steps.new_folder(),
            )

        with IntermediateTables(spark, "training-texts") as text_tables:
            chunks, num_words = _chunks(docs, F.lit(0), text_tables)
            shards = num_words // _WORDS_PER_SHARD + 1
            layers = []
            for shard_range in _plan_shard_rounds(shards):
                windows = chunks.mapInArrow(
                    partial(
                        _count_windows, order=order, shards=shards, due=shard_range
                    ),
                    SCHEMA,
                )
                parts = _repartition_and_group(windows, len(shard_range)).applyInArrow(
                    lambda shard: _count_shard_ngrams(shard, order, shards),
                    _PARTIAL_COUNTS_SCHEMA,
                )
                layers.append(merge_and_write(parts, len(shard_range)))

        unigram_counts = map_shards(
            spark,
            range(shards),
            partial(_count_words, layers, shards),
            _PARTIAL_COUNTS_SCHEMA,
        )
        merge = partial(
            _merge, [*layers, merge_and_write(unigram_counts, shards // len(layers))]
        )
        folder = (
            kept_in.new_folder() if kept_in else new_folder(spark, "language-model")
        )
        for band, shard_range in enumerate(split_into_bands(shards)):
            counts = StoredShards.write(
                map_shards(spark, shard_range, merge, SCHEMA), folder
            )
            steps.drop_partition(BAND, band)
        return Model(counts, shards, min_vocabulary)


def _plan_shard_rounds(shards: int) -> list[range]:
    """Return the range of shards to count in each round."""
    cum_weights = np.cumsum(
        _TAPER ** np.arange(min(shards // _SHARDS_PER_TURN + 1, _MOST_TURNS))
    )
    boundaries = {
        0,
        *(round(shards * weight / cum_weights[-1]) for weight in cum_weights),
    }
    return [range(start, stop) for start, stop in pairwise(sorted(boundaries))]


def perplexities(
    docs: DataFrame,
    model: Model,
    order: int = 3,
    hot_grams: int = 1 << 19,
    left_out: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``word_perplexity`` and ``repetition`` per document.

    ``word_perplexity`` is the unigram perplexity, ignoring ``min_vocabulary``. ``repetition`` is model-independent:
    it sums the log of each token's frequency within the document, so it is 0 if all words are distinct. ``left_out``
    names a column with the number of copies of each document in the training data (null for none). Those copies are
    subtracted from the model when scoring that document.

    The end marker counts as a word, so null or empty text also has a perplexity. Both perplexities are null for a
    language missing from the model. Nearly every task needs the ``hot_grams`` most frequent n-grams, so they are
    broadcast, along with a Bloom filter of at most 32 MB that keeps most unknown n-grams out of the shuffle. Neither
    affects the result. ``docs`` is read more than once, so persist it if it is expensive to compute.
    """
    spark = docs.sparkSession
    copies = F.zeroifnull(left_out) if left_out else F.lit(0)
    total_bytes = docs.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    num_rounds = min(total_bytes // _BYTES_PER_TURN + 1, _MOST_TURNS)
    with broadcast_scope():
        summary = _broadcast_model_summary(spark, model, hot_grams)
        num_tasks = _tasks(spark, total_bytes // num_rounds // _CHUNK_BYTES + 1)
        splits = (
            docs.filter(bucket(num_rounds, "doc_id") == round_id).coalesce(num_tasks)
            for round_id in range(num_rounds)
        )
        return reduce(
            DataFrame.union,
            [
                _score_documents(split, copies, model, summary, order)
                for split in splits
            ],
        )


def _score_documents(
    docs: DataFrame, copies: Column, model: Model, head: Broadcast, order: int
) -> DataFrame:
    """Compute and materialize ``perplexities`` for one round of documents."""
    shards = model.shards
    min_vocabulary = model.min_vocabulary

    def score(chunk: pa.Table, chunk_results: pa.Table) -> pa.Table:
        return _score_chunk(
            chunk, chunk_results.sort_by("place"), head.value, order, min_vocabulary
        )

    with IntermediateTables(docs.sparkSession, "scored-texts") as steps:
        chunks, num_words = _chunks(docs, copies, steps)
        requests = chunks.mapInArrow(
            partial(_build_lookup_requests, head, order, shards),
            "shard int, keys binary, chunk long",
        )
        # A small model has few shards, so salt the requests to spread each shard's lookups over several groups.
        groups = order * num_words // _KEYS_PER_SHARD + 1
        requests = requests.withColumn("party", bucket(groups // shards + 1, "chunk"))
        results = _repartition_and_group(
            requests, groups, "shard", "party"
        ).applyInArrow(
            lambda keys: _resolve_lookup_requests(keys, model), _LOOKUP_RESULTS_SCHEMA
        )
        # Materializing the lookup results frees the key shuffle before the document shuffle starts.
        results, num_chunks = steps.save(results), chunks.count()
        grouped_chunks, grouped_results = (
            _repartition_and_group(df, num_chunks, "chunk") for df in (chunks, results)
        )
        return saved(
            grouped_chunks.cogroup(grouped_results).applyInArrow(score, _SCORES_SCHEMA),
            "perplexities",
        )


def _tasks(spark: SparkSession, groups: int) -> int:
    """Choose a task count for full groups. Startup costs about one group, so each task takes several if possible."""
    return max(
        min(groups, spark.sparkContext.defaultParallelism),
        groups // _SHARDS_PER_TASK,
        1,
    )


def _repartition_and_group(rows: DataFrame, groups: int, *keys: str) -> GroupedData:
    """Repartition for about ``groups`` full groups, then group. Spark's size-based task count would be too low.

    Without ``keys``, group by shard and assign shards to partitions round-robin.
    """
    num_tasks = _tasks(rows.sparkSession, groups)
    if keys:
        return rows.repartition(num_tasks, *keys).groupBy(*keys)
    return rows.repartitionById(num_tasks, "shard").groupBy("shard")


def _chunks(
    docs: DataFrame, copies: Column, steps: IntermediateTables
) -> tuple[DataFrame, int]:
    """Return the documents as materialized ``_CHUNK_SCHEMA`` rows with a ``chunk`` id, and the total word count."""

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
            words, offsets = split_words(batch["text"])
            metadata = batch.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(offsets), pa.int64())
            )
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(metadata)], metadata[name])
                for name in metadata.column_names
            }
            distinct_words = pa.DictionaryArray.from_arrays(
                np.arange(len(words.dictionary)), words.dictionary
            )
            word_ids = words.indices.to_numpy()
            vocabulary = hash_words(distinct_words)
            # Byte-shuffle the ids: grouping bytes of the same significance improves compression.
            byte_planes = word_ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
            yield pa.record_batch(
                list_columns
                | {
                    "vocabulary": [vocabulary.tobytes()],
                    "words": [byte_planes.tobytes()],
                }
            )

    columns = (
        "bigint(doc_id) AS doc_id",
        "nvl(text, '') AS text",
        "nvl(string(lang), '') AS lang",
    )
    texts = docs.select(*map(F.expr, columns), copies.cast("long").alias("copies"))
    chunks = steps.save(
        texts.mapInArrow(encode_chunks, _CHUNK_SCHEMA).withColumn(
            "chunk", F.monotonically_increasing_id()
        )
    )
    return (
        chunks,
        chunks.selectExpr("explode(n_words)")
        .selectExpr("nvl(sum(col + 1), 0)")
        .first()[0],
    )


def _get_list_values(chunk: Rows, column: str) -> pa.Array:
    return chunk[column][0].values


def _apply_in_batches(
    func: Callable[[np.ndarray], np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """Apply a row-wise function in batches of ``_WORDS_PER_BATCH`` rows."""
    return np.concatenate(
        [
            func(rows[start : start + _WORDS_PER_BATCH])
            for start in range(0, len(rows) or 1, _WORDS_PER_BATCH)
        ]
    )


class _ChunkNgrams:
    """The n-grams of a chunk. ``keys[n - 1][i]`` is the n-gram that ends at position ``i``.

    Each document consists of a begin marker (treated as unlimited left padding), its words and an end marker.
    Its root is the key of the empty n-gram and identifies its language.
    """

    def __init__(self, chunk: Rows, order: int):
        self.lengths = _get_list_values(chunk, "n_words").to_numpy()
        num_docs = len(self.lengths)
        offsets = lengths_to_offsets(self.lengths)
        self.owners = np.repeat(np.arange(num_docs), self.lengths + 2)
        self.beginnings = offsets[:-1] + 2 * np.arange(num_docs)
        self.roots = hash_words(_get_list_values(chunk, "lang").dictionary_encode())
        word_ids = (
            np.stack(decode_numbers(chunk, "words", np.uint8).reshape(4, -1), axis=1)
            .view("<u4")
            .ravel()
        )
        words = decode_numbers(chunk, "vocabulary").take(word_ids)
        padded_words = np.insert(
            words, np.repeat(offsets, 2)[1:-1], np.tile([_BEGIN, _END], num_docs)
        )
        self.keys = [
            _apply_in_batches(
                mix64, padded_words + np.repeat(self.roots, self.lengths + 2)
            )
        ]
        while len(self.keys) < order:
            self.keys.append(
                _apply_in_batches(mix64, self.before(self.keys[-1])) + self.keys[0]
            )

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag values by one position within each document. Begin markers keep their own value."""
        lagged = np.roll(values, 1)
        lagged[self.beginnings] = values[self.beginnings]
        return lagged

    def all_keys(self) -> np.ndarray:
        """Return all keys needed for scoring: n-grams by order, document roots, then counts-of-counts keys by order."""
        tally_keys = [_tally_key(self.roots, n + 1) for n in range(len(self.keys))]
        return np.concatenate([*self.keys, self.roots, *tally_keys])

    def repetition(self) -> np.ndarray:
        """Return each document's sum of ``count * ln(count)`` over its distinct words."""
        doc_bits = len(self.lengths).bit_length()
        scale = 1 << 20
        word_bits = 64 - doc_bits
        doc_word_keys = np.sort(
            self.owners.astype(np.uint64) << word_bits | self.keys[0] >> doc_bits
        )
        starts, counts = find_equal_runs(doc_word_keys)
        terms = np.round(counts * np.log(counts) * scale)
        return (
            np.bincount(
                (doc_word_keys[starts] >> word_bits).astype(np.int64),
                terms,
                len(self.lengths),
            )
            / scale
        )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash n-grams to keys. Each input row holds a language root followed by the n-gram's words."""
    if ngrams.shape[1] == 1:
        return ngrams[:, 0]
    return _apply_in_batches(
        lambda batch: reduce(lambda key, word: mix64(key) + word, batch.T[1:]), ngrams
    )


def _tally_key(roots: np.ndarray, order: int) -> np.ndarray:
    return mix64(roots + order)


def _to_context_counts(counts: np.ndarray) -> np.ndarray:
    """Return each n-gram's contribution to its context's total and numbers of followers with count 1, 2 and 3+."""
    return np.stack([counts, counts == 1, counts == 2, counts > 2]).T


def _to_counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return each n-gram's contribution to the counts of counts (1 to 4) for its language and order."""
    return (counts == np.arange(1, 5)[:, None]).astype(np.int8).T


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a group id for each key and the index of each group's first occurrence."""
    group_ids, _ = factorize(keys)
    return group_ids, find_equal_runs(np.maximum.accumulate(group_ids))[0]


def _partition_ngrams(
    shard_ids: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack n-gram rows and their counts into one row per shard."""
    by_shard = bucket_order(shard_ids)
    return pack(
        shard_ids[by_shard],
        ngrams.take(by_shard, axis=0),
        counts.take(by_shard, axis=0),
    )


def _lookahead_words(order: int) -> int:
    """Return how many words a window includes after its n-gram: 1 if contexts can have two or more words, else 0."""
    return int(order > 2)


def _count_windows(
    batches: Iterator[pa.RecordBatch], order: int, shards: int, due: range
) -> Iterator[pa.RecordBatch]:
    """Count occurrences of each distinct window per chunk, for the shards in ``due``.

    A window holds the words of the n-gram at a position plus ``_lookahead_words``. N-grams are sharded by their last
    two words, so one shard sees every word that precedes or follows them and their counts are stored only once.
    """
    for chunk in slice_batches(batches, 1):
        ngrams = _ChunkNgrams(chunk, min(order, 2))
        shard_ids, words = assign_shards(ngrams.keys[-1], shards), ngrams.keys[0]
        positions = np.flatnonzero((shard_ids >= due.start) & (shard_ids < due.stop))
        doc_idx = ngrams.owners[positions]
        first, last = (
            ngrams.beginnings[doc_idx],
            (ngrams.beginnings + ngrams.lengths + 1)[doc_idx],
        )
        window_words = (
            words[np.clip(positions + offset, first, last)]
            for offset in range(1 - order, 1 + _lookahead_words(order))
        )
        windows = np.column_stack([ngrams.roots[doc_idx], *window_words])
        group_ids, first_idx = _factorize_keys(_hash_ngrams(windows))
        yield from _partition_ngrams(
            shard_ids[positions[first_idx]],
            windows.take(first_idx, axis=0),
            np.bincount(group_ids)[:, None],
        ).to_batches()


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram rows and their summed counts."""
    keys, group_ids = rank_keys(_hash_ngrams(ngrams))
    distinct_idx = np.empty(len(keys), np.int64)
    distinct_idx[group_ids] = np.arange(len(group_ids))
    return ngrams.take(distinct_idx, axis=0), sum_by_group(group_ids, counts, len(keys))


def _iter_suffix_counts(
    ngrams: np.ndarray, counts: np.ndarray, min_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams with summed counts, then successively shorter suffixes with their continuation counts."""
    while ngrams.shape[1] > min_order:
        ngrams, counts = _sum_ngram_counts(ngrams, counts)
        yield ngrams, counts
        ngrams = np.delete(ngrams, 1, axis=1)
        counts = np.ones_like(counts)


def _concat_with_word_flag(parts: list[tuple[pa.Table, bool]]) -> pa.Table:
    return pa.concat_tables(
        part.append_column("is_word", pa.repeat(is_word, len(part)))
        for part, is_word in parts
    )


def _count_shard_ngrams(shard: pa.Table, length: int, shards: int) -> pa.Table:
    """Compute partial counts from one shard's windows, for its n-grams and their suffixes of two or more words.

    A unigram's predecessors span many shards, so unigram suffixes are flagged with ``is_word`` and aggregated later.
    """
    windows = decode_numbers(shard).reshape(-1, 1 + length + _lookahead_words(length))
    window_counts = decode_counts(shard, 1)
    parts = []

    def exclude_marker(
        marker: np.uint64, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mask = windows[:, length] != mix64(windows[:, 0] + marker)
        return ngrams.compress(mask, axis=0), window_counts.compress(mask, axis=0)

    def append_counts(
        keys: np.ndarray, values: np.ndarray, padding: tuple[int, int] = (1, 0)
    ) -> None:
        keys, sums = sum_by_key(keys, values)
        parts.append(
            (
                pack(
                    assign_shards(keys, shards), keys, np.pad(sums, ((0, 0), padding))
                ),
                False,
            )
        )

    if _lookahead_words(length):
        for ngrams, counts in _iter_suffix_counts(
            *exclude_marker(_END, np.delete(windows, 1, axis=1)), 3
        ):
            append_counts(
                _hash_ngrams(ngrams[:, :-1]), _to_context_counts(counts[:, 0])
            )
    for ngrams, counts in _iter_suffix_counts(
        *exclude_marker(_BEGIN, windows[:, : length + 1]), min(length, 2)
    ):
        append_counts(_hash_ngrams(ngrams), counts, (0, _COUNT_WIDTH - 1))
        lang_ids, roots = factorize(ngrams[:, 0])
        append_counts(
            _tally_key(roots, ngrams.shape[1] - 1),
            sum_by_group(lang_ids, _to_counts_of_counts(counts[:, 0]), len(roots)),
        )
    append_counts(_hash_ngrams(ngrams[:, :-1]), _to_context_counts(counts[:, 0]))
    if length > 1:
        unigrams, counts = _sum_ngram_counts(
            np.delete(ngrams, 1, axis=1), np.ones_like(counts)
        )
        parts.append(
            (
                _partition_ngrams(
                    assign_shards(_hash_ngrams(unigrams), shards), unigrams, counts
                ),
                True,
            )
        )
    return _concat_with_word_flag(parts)


def _merge_partial_counts(parts: pa.Table) -> pa.Table:
    """Merge one round's partial counts for a shard into an ``encode_shard`` row and a row of unigrams."""
    shard = parts["shard"][0].as_py()
    is_word = parts["is_word"].to_numpy()
    count_rows = parts.filter(~is_word)
    unigram_rows = parts.filter(is_word)
    row = encode_shard(
        shard,
        *sum_by_key(
            decode_numbers(count_rows), decode_counts(count_rows, _COUNT_WIDTH)
        ),
    )
    unigrams, counts = _sum_ngram_counts(
        decode_numbers(unigram_rows).reshape(-1, 2), decode_counts(unigram_rows, 1)
    )
    return _concat_with_word_flag(
        [
            (row, False),
            (pack(np.full(len(unigrams), shard, np.int32), unigrams, counts), True),
        ]
    )


def _read_merged_rows(
    layers: list[StoredShards], shard: int, is_word: bool
) -> list[pa.RecordBatch]:
    return [
        row
        for layer in layers
        for row in layer.rows(shard)
        if row["is_word"][0].as_py() == is_word
    ]


def _count_words(
    layers: list[StoredShards], shards: int, shard: int
) -> Iterator[pa.Table]:
    if rows := _read_merged_rows(layers, shard, True):
        yield _count_shard_ngrams(pa.Table.from_batches(rows), 1, shards)


def _merge(layers: list[StoredShards], shard: int) -> Iterator[pa.Table]:
    if parts := [
        decode_shard(row, _COUNT_WIDTH)
        for row in _read_merged_rows(layers, shard, False)
    ]:
        yield encode_shard(shard, *sum_by_key(*map(np.concatenate, zip(*parts))))


@dataclass(frozen=True)
class _ModelSummary:
    """Model data broadcast to every task: counts of the most frequent keys and a Bloom filter of all keys."""

    hot_rows: pa.Table
    presence: np.ndarray

    @cached_property
    def hot(self) -> tuple[np.ndarray, np.ndarray]:
        sort_idx = np.argsort(keys := decode_numbers(self.hot_rows))
        return keys[sort_idx], decode_counts(self.hot_rows, _COUNT_WIDTH).take(
            sort_idx, axis=0
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        word_idx, masks = _bloom_filter_bits(keys, len(self.presence))
        return self.presence.take(word_idx) & masks == masks

    def sort_out(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of keys that need a shard lookup, the indices of hot keys, and their rows in ``hot``."""
        candidates = np.flatnonzero(_apply_in_batches(self.may_hold, keys))
        matches, rows = find(keys[candidates], self.hot[0])
        return np.delete(candidates, matches), candidates[matches], rows


def _bloom_filter_bits(keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask in the Bloom filter. Nearby keys map to nearby words."""
    return assign_shards(keys, words), reduce(
        np.bitwise_or, (1 << (keys >> shift & 63) for shift in _BLOOM_SHIFTS)
    )


def _capped_frequency(counts: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.maximum(counts[:, 0], counts[:, 1]), _MAX_KEY_FREQUENCY, dtype=np.int64
    )


def _broadcast_model_summary(
    spark: SparkSession, model: Model, hot_grams: int
) -> Broadcast:
    """Build and broadcast a ``_ModelSummary`` with at most ``hot_grams`` hot keys."""

    def build_histogram(shard: int) -> Iterator[pa.Table]:
        for _, counts in model.read(shard):
            yield pa.table(
                [*np.unique(_capped_frequency(counts), return_counts=True)],
                ["heat", "size"],
            )

    def summarize_shard(shard: int) -> Iterator[pa.Table]:
        for keys, counts in model.read(shard):
            word_idx, masks = _bloom_filter_bits(keys, bloom_words)
            segment = np.zeros(word_idx[-1] - word_idx[0] + 1, np.uint64)
            np.bitwise_or.at(segment, word_idx - word_idx[0], masks)
            # A row without counts is a Bloom filter segment, and its shard column holds the segment's word offset.
            yield pack(
                np.full(len(segment), word_idx[0]),
                segment,
                np.empty((len(segment), 0), int),
            )
            is_hot = _capped_frequency(counts) > hot_threshold
            yield pack(np.zeros(is_hot.sum(), np.int32), keys[is_hot], counts[is_hot])

    with IntermediateTables(spark, "model-head") as steps:
        shards = range(model.shards)
        histogram = steps.save(
            map_shards(spark, shards, build_histogram, "heat long, size long")
            .groupBy("heat")
            .sum("size")
        )
        frequencies, key_counts = (
            column.to_numpy()
            for column in histogram.toArrow().sort_by([("heat", "descending")])
        )
        hot_threshold = frequencies[key_counts.cumsum() > hot_grams].max(initial=-1)
        bloom_words = min(int(key_counts.sum()) // 2 + 1, _MAX_BLOOM_WORDS)
        summaries = steps.save(map_shards(spark, shards, summarize_shard, SCHEMA))
        bloom_filter = np.zeros(bloom_words, np.uint64)
        for offset, segment in (
            summaries.filter("length(small) = 0")
            .select("shard", "keys")
            .toLocalIterator(True)
        ):
            bloom_filter[offset : offset + len(segment) // 8] |= np.frombuffer(
                segment, np.uint64
            )
        return share(
            spark,
            _ModelSummary(
                summaries.filter("length(small) > 0").toArrow(), bloom_filter
            ),
        )


def _build_lookup_requests(
    head: Broadcast, order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per (chunk, shard) pair with the sorted, deduplicated keys to look up."""
    for chunk in slice_batches(batches, 1):
        keys = np.sort(_ChunkNgrams(chunk, order).all_keys())
        keys = keys.compress(np.append(True, keys[1:] != keys[:-1]))
        keys = keys[head.value.sort_out(keys)[0]]
        requests = pack(assign_shards(keys, shards), keys)
        yield from requests.append_column(
            "chunk", pa.repeat(chunk["chunk"][0], len(requests))
        ).to_batches()


def _resolve_lookup_requests(requests: pa.Table, model: Model) -> pa.Table:
    """Look up the counts for each request, preserving key order so the keys need not be shuffled back."""
    request_idx = np.repeat(
        np.arange(len(requests)),
        [len(keys) // 8 for keys in requests["keys"].to_pylist()],
    )
    keys = decode_numbers(requests)
    shard_data = next(
        model.read(requests["shard"][0].as_py()),
        (keys[:0], np.empty((0, _COUNT_WIDTH), np.int64)),
    )
    results = pack(request_idx, keys, lookup_counts(keys, *shard_data))
    shard_ids = requests["shard"].cast(pa.int64())
    return pa.table(
        {
            "chunk": requests["chunk"],
            "place": shard_ids,
            "small": results["small"],
            "large": results["large"],
        }
    )


def _score_chunk(
    chunk: pa.Table,
    lookup_results: pa.Table,
    head: _ModelSummary,
    order: int,
    min_vocabulary: int,
) -> pa.Table:
    """Score a chunk's documents from its lookup results, returning ``_SCORES_SCHEMA`` rows."""
    ngrams = _ChunkNgrams(chunk, order)
    copies = _get_list_values(chunk, "copies").to_numpy()
    keys, key_idx = rank_keys(ngrams.all_keys())
    lookup_idx, hot_idx, hot_rows = head.sort_out(keys)
    counts, rows = stack_counts(
        len(keys),
        (lookup_idx, decode_counts(lookup_results, _COUNT_WIDTH)),
        (hot_idx, head.hot[1].take(hot_rows, axis=0)),
    )
    by_position, by_doc = np.split(rows.take(key_idx), [order * len(ngrams.owners)])
    by_position = by_position.reshape(order, -1)
    by_doc = by_doc.reshape(order + 1, -1)

    mean_log_probs = np.empty((2, len(copies)))
    lacks_model = np.empty(len(copies), bool)
    for doc_batch in _batch_texts_by_training_status(ngrams.lengths, copies):
        doc_idx, positions = repeat_with_index(ngrams.lengths[doc_batch] + 1)
        positions += (ngrams.beginnings[doc_batch] + 1)[doc_idx]
        contexts = by_doc[0][doc_batch][doc_idx], *by_position[:-1].take(
            positions - 1, axis=1
        )
        rows_by_order = zip(
            by_position.take(positions, axis=1), contexts, by_doc[1:, doc_batch]
        )
        levels = [
            _Level.of(counts, doc_idx, *level_rows) for level_rows in rows_by_order
        ]
        *probabilities, vocab_size = _interpolate(
            levels, copies[doc_batch][doc_idx], min_vocabulary
        )
        mean_log_probs[:, doc_batch] = [
            np.bincount(doc_idx, np.log(probs)) / (ngrams.lengths[doc_batch] + 1)
            for probs in probabilities
        ]
        lacks_model[doc_batch] = np.bincount(doc_idx, vocab_size > 1) == 0

    scores = {
        name: _get_list_values(chunk, name) for name in ("doc_id", "lang", "n_words")
    }
    for name, mean_log_prob in zip(("perplexity", "word_perplexity"), mean_log_probs):
        scores[name] = pa.array(np.exp(-mean_log_prob), mask=lacks_model)
    return pa.table(scores | {"repetition": ngrams.repetition()})


def _batch_texts_by_training_status(
    lengths: np.ndarray, copies: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield document indices in batches of about ``_WORDS_PER_BATCH`` words, each all training or all unseen."""
    for doc_idx in np.flatnonzero(copies), np.flatnonzero(copies == 0):
        starts, sizes = find_equal_runs(
            np.cumsum(lengths[doc_idx] + 1) // _WORDS_PER_BATCH
        )
        yield from (doc_idx[start : start + size] for start, size in zip(starts, sizes))


def _interpolate(
    levels: list["_Level"], decrements: np.ndarray, min_vocabulary: int
) -> tuple[np.ndarray, ...]:
    """Return the interpolated probability, unigram probability and vocabulary size for each word.

    From the highest order down, a word's probability is ``prob`` plus ``weight`` times its lower-order probability.
    """
    prob, weight = 0.0, 1.0
    for level in reversed(levels):
        if decrements.any():
            decrements = level.leave_out(decrements)
        discounted_prob, backoff = level.shares()
        prob = prob + weight * discounted_prob
        weight = weight * backoff
    vocab_size = sum(levels[0].followers.T[1:], np.int64(1))
    return (
        prob + weight / np.maximum(vocab_size, min_vocabulary),
        discounted_prob + backoff / vocab_size,
        vocab_size,
    )


class _Level(NamedTuple):
    """Counts for one n-gram order of a document batch. ``tallies`` is per document; all other fields are per word."""

    owners: np.ndarray
    grams: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray
    followers: np.ndarray
    tallies: np.ndarray

    @classmethod
    def of(
        cls,
        table: np.ndarray,
        doc_idx: np.ndarray,
        ngram_rows: np.ndarray,
        context_rows: np.ndarray,
        tally_rows: np.ndarray,
    ):
        """Build a level from a count table and the row indices of the n-grams, contexts and counts of counts."""
        counts = table.take(ngram_rows, axis=0)[:, 0]
        followers = table.take(context_rows, axis=0)[:, 1:]
        return cls(
            doc_idx,
            ngram_rows,
            context_rows,
            counts,
            followers,
            table[tally_rows, 1:].astype(np.int64),
        )

    def leave_out(self, decrements: np.ndarray) -> np.ndarray:
        """Decrement each word's n-gram count in place, per document. Return the decrements for the next lower order.

        A lower-order n-gram is decremented once for each extension whose count drops to zero.
        """
        num_docs = len(self.tallies)
        ngram_ids, first_idx = _factorize_keys(self.grams * num_docs + self.owners)
        old_counts = self.counts[first_idx]
        doc_idx = self.owners[first_idx]
        new_counts = np.maximum(
            old_counts
            - sum_by_group(ngram_ids, decrements[:, None], len(first_idx))[:, 0],
            0,
        )
        context_ids, contexts = factorize(self.contexts[first_idx] * num_docs + doc_idx)
        self.counts[:] = new_counts[ngram_ids]
        word_context_ids = context_ids[ngram_ids]
        for followers, delta in zip(
            self.followers.T,
            (_to_context_counts(new_counts) - _to_context_counts(old_counts)).T,
        ):
            followers += np.bincount(context_ids, delta, len(contexts)).astype(
                followers.dtype
            )[word_context_ids]
        self.tallies[:] += sum_by_group(
            doc_idx,
            _to_counts_of_counts(new_counts) - _to_counts_of_counts(old_counts),
            num_docs,
        )
        return np.bincount(
            first_idx[(new_counts == 0) & (old_counts > 0)], minlength=len(ngram_ids)
        )

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's discounted probability given its context, and the backoff weight."""
        discounts, (total, *followers) = (
            _estimate_discounts(self.tallies),
            self.followers.T,
        )
        discounted_counts = self.counts - discounts.T.ravel().take(
            4 * self.owners + np.minimum(self.counts, 3)
        )
        backoff_mass = sum(
            discount.take(self.owners) * count
            for discount, count in zip(discounts[1:], followers)
        )
        total = np.maximum(total, 1, dtype=np.float64)
        return discounted_counts / total, np.where(
            backoff_mass > 0, backoff_mass / total, 1.0
        )


def _estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts 0 to 3, one row each, from the numbers of n-grams with counts 1 to 4."""
    n = np.maximum(counts_of_counts, 1).T
    k = np.arange(1, 4)[:, None]
    estimates = k - (k + 1) * (n[0] / (n[0] + 2 * n[1])) * (n[1:] / n[:-1])
    is_valid = (counts_of_counts > 0).all(axis=1) & (estimates > 0).all(axis=0)
    return np.pad(
        np.where(is_valid, estimates, np.array(FALLBACK_DISCOUNTS)[:, None]),
        ((1, 0), (0, 0)),
    )
