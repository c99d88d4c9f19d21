"""Fingerprints for measuring how much of one text is contained in another, regardless of position.

A fingerprint is the set of a text's content-defined chunks. Each chunk is encoded as 16 hex digits: a 52-bit digest
followed by its length in bytes. Chunks are sorted, so identical texts have identical fingerprints.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from semblance.llm.buffers import split_batches_by_bytes, flatten_bytes
from semblance.llm.chunking import Chunker

_LENGTH_BITS = 12
_LONGEST_CHUNK = (1 << _LENGTH_BITS) - 1
_HASH_BATCH_BYTES = 1 << 18


def fingerprint(text: Column | str, chunk_bytes: int = 64) -> Column:
    """Compute the fingerprint of a full text of any length. Null or empty text yields an empty fingerprint.

    Duplicate chunks count once. Rows are processed independently, so ids, duplicate rows and other columns have no
    effect on the result.
    """
    chunker = Chunker(chunk_bytes)
    if 4 * chunk_bytes > _LONGEST_CHUNK:
        raise ValueError(f"chunk_bytes must be at most {_LONGEST_CHUNK // 4}")

    @F.arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", _HASH_BATCH_BYTES
        )
        return pa.array(
            (
                fp
                for batch in batches
                for fp in _compute_fingerprints(batch["text"], chunker)
            ),
            pa.string(),
        )

    return fingerprint_udf(text)


def containment(part: Column | str, whole: Column | str) -> Column:
    """Compute the length-weighted fraction of chunks in fingerprint ``part`` that also occur in ``whole``.

    Nulls are treated as empty. Returns 1 if both fingerprints are empty and 0 if only one is.
    """

    @F.arrow_udf("double")
    def containment_udf(part_fps: pa.Array, whole_fps: pa.Array) -> pa.Array:
        return pa.array(
            map(_containment, part_fps.to_pylist(), whole_fps.to_pylist()), pa.float64()
        )

    return containment_udf(part, whole)


def _compute_fingerprints(texts: pa.Array, chunker: Chunker) -> list[str]:
    data, offsets = flatten_bytes(texts)
    (boundaries, text_offsets), content = chunker.cut(data, offsets), data.tobytes()
    digests = np.array(
        [
            xxh3_64_intdigest(content[start:end])
            for start, end in pairwise(boundaries.tolist())
        ],
        np.uint64,
    )
    chunks = digests << _LENGTH_BITS | np.diff(boundaries).astype(np.uint64)
    return [
        _deduplicate_sorted(chunks[lo:hi]).astype(">u8").tobytes().hex()
        for lo, hi in pairwise(text_offsets.tolist())
    ]


def _deduplicate_sorted(chunks: np.ndarray) -> np.ndarray:
    chunks = np.sort(chunks)
    return np.concatenate([chunks[:1], chunks[1:][chunks[1:] != chunks[:-1]]])


def _containment(part: str | None, whole: str | None) -> float:
    if not part or not whole:
        return float(not part and not whole)
    part_chunks, whole_chunks = (
        np.frombuffer(bytes.fromhex(fp), ">u8").astype(np.uint64)
        for fp in (part, whole)
    )
    lengths = part_chunks & _LONGEST_CHUNK
    return float(
        lengths[
            whole_chunks.take(whole_chunks.searchsorted(part_chunks), mode="clip")
            == part_chunks
        ].sum()
        / lengths.sum()
    )
