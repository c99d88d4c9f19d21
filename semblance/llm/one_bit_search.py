"""Approximate maximum inner product search over coarse clusters of ``one_bit_codes``.

Hierarchical k-means clusters vectors into blocks of bounded size. Each query first probes the block with the
best-scoring centroid to get a score threshold. It then probes only the blocks that could reach that threshold, since no
inner product exceeds the centroid's by more than the query norm times the block radius. How many blocks this prunes
depends on how clustered the vectors are.

Queries are routed to the blocks, so the index is shuffled about once in each of the two phases, for any query count.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.functions.arrow import slice_batches, to_matrix
from semblance.llm.corpus import deduplicate_by_id
from semblance.llm.one_bit_codes import BLOCK_SCHEMA, Block, quantize
from semblance.neighbors.regions import split_into_regions
from semblance.operators.joins import broadcast_if_small, lookup, hint_sort_merge
from semblance.operators.ranking import first_per_group, top_per_group
from semblance.session import get_parallelism
from semblance.steps import IntermediateTables, saved

_BLOCK_ELEMENTS, _BLOCK_ROWS = 1 << 20, 1 << 14
_PAGE_BYTES, _ROUTED_AT_ONCE = 2 << 20, 64
_PROBES_SCHEMA = "block long, query_id long, query binary, floor double"
_RESULTS_SCHEMA = "query_id long, vec_id long, score double"

# Maps a batch of queries routed to one block or directory page to result batches.
BatchHandler = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> DataFrame:
    """Index each valid (``vec_id``, ``embedding``) row, using one bit per dimension and at least ``min_bits``.

    Vectors that are null, empty or zero, or have a null or non-finite component, are dropped. If none remain, the
    index is empty. Ids are deduplicated with ``deduplicate_by_id``, and other columns are ignored.
    """

    def encode_block(members: pa.Table) -> pa.Table:
        members = members.sort_by("vec_id")
        fields = quantize(
            members["vec_id"].to_numpy(),
            to_matrix(members["embedding"], precision),
            min_bits,
            seed,
        )
        return pa.Table.from_pylist(
            [
                {name: members[name][0].as_py() for name in ("dimension", "vec_id")}
                | fields
            ]
        )

    precision = _embedding_dtype(vectors)
    groups = _assign_regions(_filter_valid_vectors(vectors)).groupBy("region")
    blocks = groups.applyInArrow(
        encode_block, f"dimension long, vec_id long, {BLOCK_SCHEMA}"
    )
    return saved(blocks.withColumnRenamed("vec_id", "block"), "one-bit-index")


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 2.5
) -> DataFrame:
    """Return each valid query's top ``k`` vectors of equal dimension: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries have ``vec_id`` and ``embedding`` columns and never match their own id. Scores are exact double-precision
    inner products, with ties broken by the smaller id. Each query gets ``k`` results if enough vectors exist.
    ``confidence`` is the error bound in standard deviations: a higher value reads more vectors and improves recall.
    """
    return search_with_probe_count(index, queries, k, confidence)[0]


def search_with_probe_count(
    index: DataFrame, queries: DataFrame, k: int, confidence: float
) -> tuple[DataFrame, int]:
    """Return the ``search`` results and the total number of (query, block) probes."""
    if k < 1:
        raise ValueError("k must be positive")
    precision = _embedding_dtype(queries)
    make_scanner = partial(_make_scanner, precision, k, confidence)
    with IntermediateTables(index.sparkSession, "one-bit-search") as steps:
        pages = steps.save(_build_block_directory(index, k))
        num_pages, num_blocks, num_dimensions = pages.agg(
            F.count("*"), F.sum("size"), F.count_distinct("dimension")
        ).first()

        def route_queries(query_df: DataFrame) -> DataFrame:
            page_keys = broadcast_if_small(pages.select("dimension", "page"), num_pages)
            return _dispatch_queries(
                pages,
                query_df.join(page_keys, "dimension"),
                "page",
                partial(_make_router, precision),
                _PROBES_SCHEMA,
            )

        initial_probes = steps.save(
            first_per_group(
                route_queries(_pack_queries(queries)),
                ["query_id"],
                [F.desc("floor"), "block"],
            )
        )
        results, num_probes = (
            _dispatch_queries(
                index,
                initial_probes.withColumn("floor", F.lit(-np.inf)),
                "block",
                make_scanner,
                _RESULTS_SCHEMA,
            ),
            initial_probes.count(),
        )
        if (num_blocks or 0) > num_dimensions:
            results = steps.save(results)
            thresholds = results.groupBy("query_id").agg(
                F.when(F.count("*") == k, F.min("score")).alias("floor")
            )
            query_df = (
                initial_probes.drop("floor")
                .join(hint_sort_merge(thresholds), "query_id", "left")
                .fillna({"floor": -np.inf})
            )
            extra_probes = steps.save(
                route_queries(
                    query_df.selectExpr(
                        "*", f"length(query) div {precision.itemsize} AS dimension"
                    )
                )
            )
            results, num_probes = (
                results.union(
                    _dispatch_queries(
                        index, extra_probes, "block", make_scanner, _RESULTS_SCHEMA
                    )
                ),
                num_probes + extra_probes.count(),
            )
        top_k = top_per_group(results, ["query_id"], [F.desc("score"), "vec_id"], k)
        return (
            saved(top_k.select("query_id", "rank", "vec_id", "score"), "nearest"),
            num_probes,
        )


def _embedding_dtype(vectors: DataFrame) -> np.dtype:
    return np.dtype(
        "f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "f8"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid_vectors = deduplicate_by_id(vectors, "vec_id").filter(
        f"{is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.selectExpr(
        "vec_id", "embedding", "bigint(size(embedding)) AS dimension"
    )


def _pack_queries(queries: DataFrame) -> DataFrame:
    precision = _embedding_dtype(queries)

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [np.asarray(vector.values, precision).tobytes() for vector in vectors],
            pa.binary(),
        )

    return _filter_valid_vectors(queries).select(
        "dimension", F.col("vec_id").alias("query_id"), pack("embedding").alias("query")
    )


def _assign_regions(vectors: DataFrame) -> DataFrame:
    """Add a ``region`` column that clusters nearby vectors of the same dimension.

    Higher-dimensional vectors get smaller regions, and duplicates are spread across regions.
    """
    rows = vectors.selectExpr(
        "*",
        "string(dimension) AS region",
        "shiftleft(1L, ceil(log2(dimension))) AS width",
    )
    sizes = (
        rows.groupBy("width", "dimension")
        .count()
        .groupBy("width")
        .max("count")
        .collect()
    )
    parts = []
    for width, count in sizes:
        subset = rows.filter(F.col("width") == width)
        max_rows = max(1, min(_BLOCK_ROWS, _BLOCK_ELEMENTS // width))
        if count > max_rows:
            # Clip the components so that squared distances fit in single precision.
            vector = F.expr(
                "transform(embedding, x -> float(greatest(least(x, 1e12), -1e12)))"
            )
            subset = split_into_regions(
                subset.withColumns({"vector": vector, "key": F.xxhash64("vec_id")}),
                max_rows,
                width,
            )
        parts.append(subset.select(rows.columns))
    return reduce(DataFrame.union, parts) if parts else rows


def _build_block_directory(index: DataFrame, k: int) -> DataFrame:
    """Group block centroids and radii into pages of bounded size, each keyed by its smallest block id."""
    page_counts = index.groupBy("dimension").agg(
        F.ceil(F.sum(F.length("centre") + 32) / _PAGE_BYTES).alias("pages")
    )
    entry = F.struct(
        "block", "centre", "radius", (F.length("ids") > 8 * k).alias("is_ample")
    ).alias("entry")
    entries = lookup(
        index.select("dimension", "block", entry), page_counts, "dimension"
    )
    return entries.groupBy(
        "dimension", F.pmod(F.xxhash64("block"), "pages").alias("draw")
    ).agg(
        F.min("block").alias("page"),
        F.count("*").alias("size"),
        F.sort_array(F.collect_list("entry")).alias("entries"),
    )


def _make_router(precision: np.dtype, page: dict) -> BatchHandler:
    """Build a handler that selects which of a page's blocks each query should probe.

    The first phase selects the best-scoring block. The second selects all others that can reach the query's threshold.
    """
    block_ids, centroids, radii, has_enough_vectors = zip(
        *(entry.values() for entry in page["entries"])
    )
    block_ids, centroids = np.array(block_ids), np.frombuffer(
        b"".join(centroids)
    ).reshape(len(block_ids), -1)
    # Add a tolerance so that rounding error cannot prune a block that ties with the threshold.
    padded_radii = radii + 1e-9 * (radii + np.linalg.norm(centroids, axis=1))

    def route(query_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches([query_batch], _ROUTED_AT_ONCE):
            queries = to_matrix(batch["query"], precision).astype(np.float64)
            if "floor" in batch.schema.names:
                thresholds = batch["floor"].to_numpy()
                initial_blocks = batch["block"].to_numpy()
                upper_bounds = queries @ centroids.T + np.outer(
                    np.linalg.norm(queries, axis=1), padded_radii
                )
                rows, columns = np.nonzero(
                    (upper_bounds >= thresholds[:, None])
                    & (block_ids != initial_blocks[:, None])
                )
            else:
                centroid_scores = np.where(
                    has_enough_vectors,
                    np.einsum("qd,bd->qb", queries, centroids),
                    -np.inf,
                )
                thresholds, rows, columns = (
                    centroid_scores.max(axis=1),
                    np.arange(len(batch)),
                    centroid_scores.argmax(axis=1),
                )
            query_columns = {
                name: batch[name].take(rows) for name in ("query_id", "query")
            }
            yield pa.record_batch(
                {"block": block_ids[columns]}
                | query_columns
                | {"floor": thresholds[rows]}
            )

    return route


def _make_scanner(
    precision: np.dtype, k: int, confidence: float, stored: dict
) -> BatchHandler:
    block = Block.of(stored)

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = to_matrix(batch["query"], precision).astype(np.float64)
        return block.search(
            batch["query_id"].to_numpy(),
            queries,
            batch["floor"].to_numpy(),
            k,
            confidence,
        )

    return scan


def _dispatch_queries(
    targets: DataFrame,
    queries: DataFrame,
    key: str,
    make_handler: Callable[[dict], BatchHandler],
    schema: str,
) -> DataFrame:
    """Co-partition queries with their target row by ``key`` and stream them through that target's handler.

    To handle skew, a target is salted and replicated only if it has more than one task's share of the queries.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        handler = None
        for batch in batches:
            target_rows = np.flatnonzero(batch["host"].is_valid()).tolist()
            for target_row, end in zip([-1, *target_rows], [*target_rows, len(batch)]):
                if target_row >= 0:
                    handler = make_handler(batch["host"][target_row].as_py())
                if end > target_row + 1:
                    yield from handler(batch[target_row + 1 : end])

    num_tasks = get_parallelism(targets.sparkSession)
    query_counts = queries.groupBy(key).count()
    num_keys, num_queries = query_counts.agg(F.count("*"), F.sum("count")).first()
    salts = broadcast_if_small(
        query_counts.select(
            key, F.ceil(F.col("count") * num_tasks / (num_queries or 1)).alias("salts")
        ),
        num_keys,
    )
    salted_queries = queries.join(salts, key).withColumn(
        "salt", F.pmod(F.xxhash64("query_id"), "salts")
    )
    salted_targets = targets.select(key, F.struct("*").alias("host")).join(salts, key)
    salted_targets = salted_targets.withColumn(
        "salt", F.expr("explode(sequence(0, salts - 1))")
    )
    combined = salted_targets.unionByName(salted_queries, allowMissingColumns=True)
    partitioned = combined.repartitionById(
        num_tasks, F.pmod(F.hash(key) + F.col("salt"), F.lit(num_tasks)).cast("int")
    )
    return partitioned.sortWithinPartitions(key, "salt", "query_id").mapInArrow(
        process_partition, schema
    )
