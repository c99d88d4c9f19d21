"""BPE encoding and decoding, with chunk deduplication so that text shared across documents is encoded only once.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the same chunks at any
position. A chunk that occurs in multiple documents is encoded once for the whole corpus. Chunk boundaries can fall
inside words, so each is repaired by re-encoding a window around it, expanded until both ends match the chunks' tokens.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from semblance.llm.buffers import (
    split_batches_by_bytes,
    cut,
    flatten_bytes,
    gather_ranges,
    lengths_to_offsets,
)
from semblance.llm.chunking import Chunker
from semblance.llm.corpus import select_texts
from semblance.llm.vocabulary import Vocabulary, load_vocabulary, find_word_boundaries
from semblance.operators.joins import hint_sort_merge
from semblance.steps import IntermediateTables, saved

_ENCODE_BATCH_BYTES = 1 << 19
_DECODE_BATCH_SIZE = 256
_DIGEST_BYTES = 16


def encode(
    docs: DataFrame,
    tokenizer: str | None = None,
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, token ``ids`` and the chunk counts ``n_chunks`` and ``n_reused``.

    The ids exactly match the ``tokenizers`` library's output for the ``tokenizer`` file, regardless of ``chunk_bytes``.
    A null or empty text produces no tokens, and empty input produces no rows. Long texts are encoded in full, using
    about 16 times their size in memory. Null and duplicate document ids are handled by ``select_texts``; extra columns
    are ignored.
    ``round_trip`` adds the ``decoded`` text in the same pass, which uses far less memory than a separate ``decode``.
    """
    texts_df = select_texts(docs)
    chunker = Chunker(chunk_bytes)
    get_vocabulary = load_vocabulary(docs.sparkSession, tokenizer)

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _ENCODE_BATCH_BYTES):
            chunks = _Chunks(batch["text"], chunker)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(chunks.owners),
                    "digest": chunks.digests,
                }
            )

    def encode_shared_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _ENCODE_BATCH_BYTES):
            chunks = _Chunks(_decompress_texts(batch["text"]), chunker)
            shared_digests = batch["digests"].flatten()
            ids = chunks.encode(
                pc.index_in(shared_digests, chunks.digests).to_numpy(), get_vocabulary()
            )
            yield pa.record_batch({"digest": shared_digests, "ids": ids})

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _ENCODE_BATCH_BYTES):
            chunks = _Chunks(_decompress_texts(batch["text"]), chunker)
            columns = chunks.assemble(
                *batch["shared"].flatten().flatten(), get_vocabulary()
            )
            if round_trip:
                columns["decoded"] = get_vocabulary().decode(columns["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)

    # Texts are shuffled twice. Compressing them first makes them a third smaller than with Spark's compression alone.
    compressed_df = texts_df.withColumn(
        "text", F.arrow_udf(_compress_texts, "binary")("text")
    )
    with IntermediateTables(docs.sparkSession, "chunks") as intermediates:
        occurrences_df = intermediates.save(
            texts_df.mapInArrow(hash_chunks, "doc_id long, digest binary")
        )
        doc_ranges_df = occurrences_df.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_doc")
        )
        shared_digests_df = (
            doc_ranges_df.filter("doc_id < last_doc")
            .groupBy("doc_id")
            .agg(F.collect_list("digest").alias("digests"))
        )
        source_docs_df = compressed_df.join(
            hint_sort_merge(shared_digests_df), "doc_id"
        )
        encoded_df = intermediates.save(
            source_docs_df.mapInArrow(encode_shared_chunks, "digest binary, ids binary")
        )
        chunks_by_doc = occurrences_df.join(
            hint_sort_merge(encoded_df), "digest"
        ).groupBy("doc_id")
        shared_chunks_df = saved(
            chunks_by_doc.agg(
                F.collect_list(F.struct("digest", "ids")).alias("shared")
            ),
            "shared-chunks",
        )
    schema = "doc_id long, ids array<int>, n_chunks long, n_reused long" + (
        ", decoded string" if round_trip else ""
    )
    return compressed_df.join(
        hint_sort_merge(shared_chunks_df), "doc_id", "left"
    ).mapInArrow(encode_documents, schema)


def decode(
    spark: SparkSession, ids: Column | str, tokenizer: str | None = None
) -> Column:
    """Decode token ids to text as the ``tokenizers`` library does, including special tokens. Nulls are preserved."""
    get_vocabulary = load_vocabulary(spark, tokenizer)

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        starts = range(0, max(len(id_lists), 1), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                get_vocabulary().decode(id_lists.slice(start, _DECODE_BATCH_SIZE))
                for start in starts
            ]
        )

    return decode_ids(ids)


class _Chunks:
    """Content-defined chunks and their digests for a batch of texts."""

    def __init__(self, texts: pa.Array, chunker: Chunker):
        self.data, self.offsets = flatten_bytes(texts)
        self.cuts, self.counts = chunker.cut(self.data, self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.counts))
        digests = [
            sha256(self.data[start:end]).digest()[:_DIGEST_BYTES]
            for start, end in pairwise(self.cuts.tolist())
        ]
        self.digests = pa.array(digests, pa.binary())

    def encode(self, chunk_idx: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
        """Encode the selected chunks independently and return each chunk's token ids packed as binary."""
        return cut(
            *vocabulary.encode(
                *gather_ranges(
                    self.data, self.cuts[chunk_idx], self.cuts[chunk_idx + 1]
                )
            )
        ).cast(pa.binary())

    def assemble(
        self, cached_digests: pa.Array, cached_ids: pa.Array, vocabulary: Vocabulary
    ) -> dict[str, pa.Array]:
        """Build each text's token ids and chunk counts, reusing cached chunk encodings and encoding the rest."""
        lookup_idx = (
            pc.index_in(self.digests, cached_digests).fill_null(-1).to_numpy().copy()
        )
        is_new = lookup_idx < 0
        lookup_idx[is_new] = len(cached_ids) + np.arange(is_new.sum())
        new_ids = self.encode(np.flatnonzero(is_new), vocabulary)
        packed_ids, byte_offsets = flatten_bytes(
            pa.concat_arrays([cached_ids, new_ids]).take(lookup_idx)
        )
        ids = self._repair(
            packed_ids.view(vocabulary.id_type),
            byte_offsets // vocabulary.id_type.itemsize,
            vocabulary,
        )
        return {
            "ids": ids,
            "n_chunks": np.diff(self.counts),
            "n_reused": np.diff(lengths_to_offsets(~is_new)[self.counts]),
        }

    def _repair(
        self, ids: np.ndarray, token_offsets: np.ndarray, vocabulary: Vocabulary
    ) -> pa.ListArray:
        """Replace the token ids around each chunk boundary by re-encoding a window that spans it.

        Windows are aligned to word boundaries. They expand until their first and last token ids match the
        corresponding ids in the left and right chunks, or they reach the text's ends. Overlapping windows are merged.
        """

        def encode_ranges(
            starts: np.ndarray, ends: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return vocabulary.encode(*gather_ranges(self.data, starts, ends))

        boundary_idx = np.flatnonzero(np.diff(self.owners) == 0) + 1
        boundary_offsets = self.cuts[boundary_idx]
        doc_idx = self.owners[boundary_idx]
        word_boundaries = find_word_boundaries(self.data, self.offsets)
        text_starts = self.offsets[doc_idx]
        text_ends = self.offsets[doc_idx + 1]
        context_words = np.ones(len(boundary_idx), np.int64)
        while True:
            starts = np.maximum(
                word_boundaries.take(
                    word_boundaries.searchsorted(boundary_offsets) - context_words,
                    mode="clip",
                ),
                text_starts,
            )
            ends = np.minimum(
                word_boundaries.take(
                    word_boundaries.searchsorted(boundary_offsets, "right")
                    + context_words
                    - 1,
                    mode="clip",
                ),
                text_ends,
            )
            starts, ends = np.minimum.accumulate(starts[::-1])[
                ::-1
            ], np.maximum.accumulate(ends)
            first = np.flatnonzero(starts >= np.append(0, ends)[:-1])
            last = np.append(first, len(boundary_idx))[1:] - 1

            patch_ids, patch_offsets = encode_ranges(starts[first], ends[last])
            replace_starts = token_offsets[boundary_idx[first]] - np.diff(
                encode_ranges(starts[first], boundary_offsets[first])[1]
            )
            replace_ends = token_offsets[boundary_idx[last]] + np.diff(
                encode_ranges(boundary_offsets[last], ends[last])[1]
            )
            combined_ids = np.concatenate([ids, patch_ids, np.zeros(1, ids.dtype)])
            patch_offsets = patch_offsets + len(ids)
            matches_left = (starts == text_starts)[first] | (
                combined_ids[replace_starts] == combined_ids[patch_offsets[:-1]]
            )
            matches_right = (ends == text_ends)[last] | (
                combined_ids[replace_ends - 1] == combined_ids[patch_offsets[1:] - 1]
            )
            if (converged := matches_left & matches_right).all():
                break
            context_words[np.repeat(~converged, last - first + 1)] *= 2

        # Interleave the unchanged token ranges with the re-encoded patches.
        range_starts = np.append(0, np.column_stack([patch_offsets[:-1], replace_ends]))
        range_ends = np.append(
            np.column_stack([replace_starts, patch_offsets[1:]]), len(ids)
        )
        offset_shifts = lengths_to_offsets(
            np.diff(patch_offsets) - (replace_ends - replace_starts)
        )
        doc_token_offsets = (
            token_offsets[self.counts]
            + offset_shifts[np.searchsorted(boundary_idx[first], self.counts)]
        )
        repaired_ids = gather_ranges(combined_ids, range_starts, range_ends)[0].astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            doc_token_offsets.astype(np.int32), repaired_ids
        )


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = ZstdCompressor(level=1).compress
    return pa.array((compress(text.as_buffer()) for text in texts), pa.binary())


def _decompress_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(ZstdDecompressor().decompress, texts.to_pylist()), pa.large_binary()
    )
