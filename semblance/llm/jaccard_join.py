"""Jaccard similarity self-join on the word n-grams of documents, using MinHash LSH banding (Broder 1997).

Exact duplicates are removed first. Texts that match on a band of MinHash values become candidates, which are verified
against their full n-gram sets. Candidate pairs are never materialized as rows: candidates are grouped into *cells* of
bounded size, and a task compares two cells that share a band with one matrix multiplication. This spreads a very large
group of near duplicates across many tasks. Counting the group's links is inherently quadratic in its number of distinct
texts; clustering alone is not.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.functions.arrow import repeat_with_index, to_lists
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
from semblance.llm.components import connected_components
from semblance.llm.corpus import join_aggregate, select_texts, exclude_documents
from semblance.operators.joins import broadcast_if_small, hint_sort_merge
from semblance.session import get_parallelism
from semblance.steps import IntermediateTables, saved

_SIGNATURE_BATCH_BYTES = 1 << 19
_CELL_BYTES = 2 << 20
_CELL_TEXTS = 512
_CELLS_PER_SALT = 64
_MATRIX_ELEMENTS = 1 << 22
_LINKS_SCHEMA = "doc_id long, links long, least long"


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the band count and rows per band that detect a pair at the threshold with probability at least ``recall``.

    Picks the most rows per band that fit within ``max_hashes``, which minimizes false positives.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if (1 - threshold**rows) ** bands <= 1 - recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.99999,
    max_hashes: int = 160,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each document.

    Two documents are linked if their similarity is at least ``threshold``, and ``n_links`` counts a document's links.
    A cluster is a connected component of the link graph, with its minimum id as ``class_id``. Disabling ``count_links``
    gives the same clusters, but omits ``n_links`` and skips comparing texts already known to share a cluster.

    Text is lowercased and split on whitespace. A text with fewer than ``words`` words is a single n-gram, so null,
    empty and blank texts are duplicates of each other. Texts are never truncated, and empty input returns no rows. The
    standard document id rule applies, and other columns are ignored.
    """
    texts, (bands, rows) = select_texts(docs), choose_bands(
        threshold, recall, max_hashes
    )
    with IntermediateTables(docs.sparkSession, "jaccard") as steps:
        signature_fn = partial(_compute_signatures, words=words, bands=bands, rows=rows)
        signatures = steps.save(
            texts.mapInArrow(
                signature_fn,
                "doc_id long, size long, digest binary, buckets array<long>",
            )
        )
        unique_docs = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        unique_docs = hint_sort_merge(steps.save(unique_docs))
        entries = _find_candidate_buckets(
            signatures.join(unique_docs, ["doc_id", "digest"], "left_semi"), steps
        )

        leaders = entries.groupBy("doc_id").agg(
            F.max_by("leader", F.struct("members", "bucket")).alias("leader")
        )
        candidates = (
            signatures.select("doc_id", "size")
            .join(unique_docs, "doc_id")
            .join(hint_sort_merge(leaders), "doc_id")
        )
        candidates = steps.save(texts.join(candidates.drop("digest"), "doc_id"))
        verifier = _CandidateVerifier(
            candidates, entries.select("bucket", "doc_id"), threshold, words, steps
        )

        if count_links:
            links = verifier.all_links()
            clusters, link_counts = verifier.classes(links), links.groupBy(
                "doc_id"
            ).agg(F.sum("links").alias("links"))
            unique_docs = unique_docs.join(
                hint_sort_merge(link_counts), "doc_id", "left"
            )
            unique_docs = unique_docs.withColumn(
                "n_links", F.expr("coalesce(links, 0) + copies - 1")
            )
        else:
            clusters = verifier.classes_only()
        clustered_docs = unique_docs.join(clusters, "doc_id", "left").withColumn(
            "class_id", F.coalesce("class_id", "doc_id")
        )
        result = signatures.join(
            hint_sort_merge(clustered_docs.drop("doc_id")), "digest"
        )
        return saved(
            result.select("doc_id", "class_id", *(["n_links"] if count_links else [])),
            "classes",
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, words: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each ``cluster_near_duplicates`` cluster, with all its columns."""
    return exclude_documents(
        docs,
        cluster_near_duplicates(docs, threshold, words, count_links=False).filter(
            "doc_id != class_id"
        ),
    )


def _find_candidate_buckets(
    signatures: DataFrame, steps: IntermediateTables
) -> DataFrame:
    """Return a row per ``doc_id`` and shared ``bucket``, with its size (``members``) and minimum id (``leader``)."""
    entries = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    return steps.save(
        join_aggregate(entries, bucket_stats.filter("members > 1"), "bucket", steps)
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies the exact similarity of ``candidates`` that share an LSH bucket in ``entries``.

    Texts are grouped by the leader of their largest bucket, which is usually the same for near duplicates. Each group
    is split into as many cells as its size requires, so every pair of texts belongs to exactly one *tile* (cell pair).
    """

    candidates: DataFrame
    entries: DataFrame
    threshold: float
    words: int
    steps: IntermediateTables

    def all_links(self) -> DataFrame:
        """Compute the links in every tile whose cells share a bucket."""
        cells = self._cells(self.candidates)
        return self._verify(cells, self._tiles(cells, self.entries, self.entries))

    def classes(self, links: DataFrame) -> DataFrame:
        """Return the ``class_id`` of each ``doc_id`` that is connected to a smaller id through ``links``."""
        edges = links.filter("least < doc_id").selectExpr(
            "doc_id AS node", "least AS parent"
        )
        return hint_sort_merge(
            connected_components(edges, self.steps).toDF("doc_id", "class_id")
        )

    def classes_only(self) -> DataFrame:
        """Compute the same clusters as ``classes(all_links())`` while verifying far fewer tiles.

        The first pass compares each cell with itself and its leader's first cell, which connects most near duplicates.
        Any missed link that would merge two clusters must be in a bucket spanning multiple cells and clusters, with an
        endpoint outside that bucket's most common cluster (``is_stray``). The second pass therefore compares only
        those documents against the whole bucket.
        """
        save = self.steps.save
        cells = self._cells(self.candidates)
        links = self._verify(
            cells, cells.selectExpr("cell", "explode(array(cell, first_cell)) AS other")
        )
        clusters = self.classes(links)

        assignments = cells.join(clusters, "doc_id", "left").withColumn(
            "class_id", F.coalesce("class_id", "doc_id")
        )
        entries = save(self.entries.join(assignments.drop("first_cell"), "doc_id"))
        bucket_flags = entries.groupBy("bucket").agg(
            F.expr(
                "min(cell) < max(cell) AND min(class_id) < max(class_id) AS is_mixed"
            )
        )
        entries = save(
            join_aggregate(
                entries, bucket_flags.filter("is_mixed"), "bucket", self.steps
            ).drop("cell")
        )
        if entries.isEmpty():
            return clusters
        cluster_sizes = entries.groupBy("bucket", "class_id").count()
        dominant_clusters = cluster_sizes.groupBy("bucket").agg(
            F.max_by("class_id", "count").alias("common")
        )
        entries = save(join_aggregate(entries, dominant_clusters, "bucket", self.steps))
        outlier_flags = entries.groupBy("doc_id").agg(
            F.expr("bool_or(class_id != common) AS is_stray")
        )
        flagged_candidates = self.candidates.join(
            hint_sort_merge(outlier_flags), "doc_id"
        )
        cells = self._cells(
            flagged_candidates.withColumn("leader", F.xxhash64("leader", "is_stray"))
        )
        additional_links = self._verify(
            cells, self._tiles(cells, entries.filter("class_id != common"), entries)
        )
        return self.classes(links.union(additional_links))

    def _cells(self, texts: DataFrame) -> DataFrame:
        """Assign each ``doc_id`` a ``cell`` and its leader's ``first_cell``. Cells sort by estimated size (``room``)."""
        group_bytes = F.sum(F.greatest("size", F.lit(_CELL_BYTES // _CELL_TEXTS)))
        splits = texts.groupBy("leader").agg(
            group_bytes.alias("room"), F.ceil(group_bytes / _CELL_BYTES).alias("splits")
        )
        cell_expr = "struct(room div splits AS room, leader, {} AS split)".format
        cells = join_aggregate(texts, splits, "leader", self.steps).selectExpr(
            "doc_id",
            f"{cell_expr('pmod(xxhash64(doc_id), splits)')} AS cell",
            f"{cell_expr('0L')} AS first_cell",
        )
        return hint_sort_merge(self.steps.save(cells))

    def _tiles(
        self, cells: DataFrame, probe_entries: DataFrame, entries: DataFrame
    ) -> DataFrame:
        """Pair the ``cell`` of each row in ``probe_entries`` with every ``other`` cell in the same bucket.

        Skewed buckets are salted to spread tile generation across many tasks.
        """
        left, right = (
            side.join(cells, "doc_id").select("bucket", "cell").distinct()
            for side in (probe_entries, entries)
        )
        right = self.steps.save(right)
        salts = (
            right.groupBy("bucket")
            .agg(F.ceil(F.count("*") / _CELLS_PER_SALT).alias("salts"))
            .filter("salts > 1")
        )
        salts = broadcast_if_small(salts, salts.count())
        left, right = (
            side.join(salts, "bucket", "left")
            for side in (right if probe_entries is entries else left, right)
        )
        left = left.selectExpr(
            "bucket", "cell", "pmod(xxhash64(cell), nvl(salts, 1)) AS salt"
        )
        right = right.selectExpr(
            "bucket", "cell AS other", "explode(sequence(0, nvl(salts, 1) - 1)) AS salt"
        )
        join_keys = ["bucket", "salt"]
        return left.repartition(get_parallelism(cells.sparkSession), *join_keys).join(
            hint_sort_merge(right), join_keys
        )

    def _verify(self, cells: DataFrame, tiles: DataFrame) -> DataFrame:
        """Return rows of ``doc_id``, a partial link count (``links``) and the minimum id those links reach (``least``).

        The larger cell of a tile is the ``host`` and the smaller is the ``guest``. Each host's guests are grouped into
        batches (``party``) of about one full cell, to avoid replicating a large cell once per small cell.
        """
        tiles = tiles.selectExpr(
            "greatest(cell, other) AS host", "least(cell, other) AS guest"
        ).distinct()
        cumulative_bytes = "sum(if(guest = host, 0, guest.room)) OVER (PARTITION BY host ORDER BY guest DESC)"
        tile_batches = tiles.selectExpr(
            "*", f"({cumulative_bytes}) div {_CELL_BYTES} AS party"
        ).groupBy("host", "party")
        required_cells = tile_batches.agg(
            F.collect_list("guest").alias("guests")
        ).selectExpr(
            "host",
            "party",
            "array_contains(guests, host) AS with_itself",
            "explode(array_union(guests, array(host)))",
        )
        members = self.candidates.join(
            hint_sort_merge(
                cells.join(required_cells.withColumnRenamed("col", "cell"), "cell")
            ),
            "doc_id",
        )
        members = members.selectExpr(
            "host",
            "party",
            "with_itself",
            "cell = host AS hosts",
            "doc_id",
            "copies",
            "text",
        )
        grouped = members.repartition(
            get_parallelism(members.sparkSession), "host", "party"
        ).groupBy("host", "party")
        threshold, words = self.threshold, self.words
        return self.steps.save(
            grouped.applyInArrow(
                lambda party: _compute_links(party, threshold, words), _LINKS_SCHEMA
            )
        )


def _compute_links(party: pa.Table, threshold: float, words: int) -> pa.Table:
    doc_id, copies, is_host = (
        party[name].to_numpy() for name in ("doc_id", "copies", "hosts")
    )
    pair_mask = (
        is_host[:, None] | is_host
        if party["with_itself"][0].as_py()
        else is_host[:, None] != is_host
    )
    np.fill_diagonal(pair_mask, False)
    adjacency = pair_mask & (
        _pairwise_jaccard(party["text"].combine_chunks(), words) >= threshold
    )
    min_ids, prev_min_ids = doc_id, None
    while not np.array_equal(min_ids, prev_min_ids):
        min_ids, prev_min_ids = (
            np.where(adjacency, min_ids, min_ids[:, None]).min(axis=1),
            min_ids,
        )
    return pa.table(
        {"doc_id": doc_id, "links": adjacency @ copies, "least": min_ids}
    ).filter(adjacency.any(axis=1))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Compute each text's size, a ``digest`` of its words, and a bucket hash for each band of its MinHash signature."""
    multipliers = (
        deterministic_uint64s("minhash", bands * rows).astype(np.uint32) | 1
    ).reshape(bands, rows)
    for batch in split_batches_by_bytes(batches, "text", _SIGNATURE_BATCH_BYTES):
        tokens, offsets = split_words(pc.utf8_lower(batch["text"]))
        word_hashes = hash_words(tokens)
        columns, ngram_offsets = _ngram_columns(word_hashes, offsets, words)
        ngram_hashes = np.zeros(ngram_offsets[-1], np.uint64)
        for column in columns:
            ngram_hashes = mix64(ngram_hashes + column)
        ngram_hashes = ngram_hashes.astype(np.uint32) | 1

        buckets = np.repeat(
            deterministic_uint64s("bands", bands)[:, None], len(batch), axis=1
        )
        permuted = np.empty_like(ngram_hashes)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                np.multiply(ngram_hashes, multiplier, out=permuted), ngram_offsets[:-1]
            )
            buckets[band] = mix64(buckets[band] + min_hashes)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": pc.binary_length(batch["text"]).cast(pa.int64()),
                "digest": [
                    sha256(word_hashes[start:end]).digest()[:16]
                    for start, end in pairwise(offsets.tolist())
                ],
                "buckets": to_lists(buckets.T.view(np.int64)),
            }
        )


def _ngram_columns(
    values: np.ndarray, offsets: np.ndarray, words: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array per n-gram word position, and each text's offsets into them. Short texts are zero-padded."""
    lengths = np.diff(offsets)
    values = np.insert(
        values, np.repeat(offsets[1:], np.maximum(words - lengths, 0)), 0
    )
    counts = np.maximum(lengths - words + 1, 1)
    starts = np.arange(counts.sum()) + np.repeat(
        np.arange(len(counts)) * (words - 1), counts
    )
    return [
        values[position:].take(starts) for position in range(words)
    ], lengths_to_offsets(counts)


def _pairwise_jaccard(texts: pa.Array, words: int) -> np.ndarray:
    """Compute the exact Jaccard similarity matrix. N-grams get ids by factorizing their words, not by hashing."""
    tokens, offsets = split_words(pc.utf8_lower(texts))
    (ngram_ids, *columns), ngram_offsets = _ngram_columns(
        tokens.indices.to_numpy().astype(np.int64) + 1, offsets, words
    )
    for column in columns:
        ngram_ids = factorize(ngram_ids * (len(tokens.dictionary) + 1) + column)[0]
    postings = np.sort(
        ngram_ids * len(texts) + repeat_with_index(np.diff(ngram_offsets))[0]
    )
    ngram_ids, text_indices = np.divmod(
        postings[find_equal_runs(postings)[0]], len(texts)
    )
    set_sizes = np.bincount(text_indices)
    doc_freqs = find_equal_runs(ngram_ids)[1]

    # Only n-grams found in multiple texts contribute to an intersection. Process them in chunks to bound memory.
    text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    ngram_ids = repeat_with_index(doc_freqs)[0]
    chunk_size = math.ceil(_MATRIX_ELEMENTS / len(texts))
    intersections = np.zeros((len(texts), len(texts)))
    for start in range(0, len(doc_freqs), chunk_size):
        chunk = slice(*np.searchsorted(ngram_ids, [start, start + chunk_size]))
        incidence = np.zeros(
            (min(chunk_size, len(doc_freqs) - start), len(texts)), np.float32
        )
        incidence[ngram_ids[chunk] - start, text_indices[chunk]] = 1
        intersections += incidence.T @ incidence
    return intersections / (set_sizes[:, None] + set_sizes - intersections)
