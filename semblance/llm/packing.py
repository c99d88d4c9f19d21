"""Pack documents into training sequences so that each sequence has the target mixture of sources.

Each source is a queue of tokens: its documents concatenated in a seeded random order. Deficit round-robin
(Shreedhar and Varghese 1996) fills consecutive context windows from the queues. The deficits at the start of a window
can be computed from its index, so tasks schedule their window ranges independently and still get exact deficits.

The number of sources is unbounded, so they are kept in a DataFrame and scheduled as a tree. A window's capacity is
split among groups of sources, and each group's turns are split among its members by the same round-robin. No task
needs more than one group's totals.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, batched
from math import lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from semblance.functions.arrow import slice_batches
from semblance.llm.buffers import split_batches_by_bytes, cut, flatten_bytes
from semblance.llm.corpus import select_texts
from semblance.llm.vocabulary import load_vocabulary
from semblance.operators.joins import lookup, hint_sort_merge
from semblance.operators.ranking import number_rows
from semblance.session import get_parallelism
from semblance.steps import IntermediateTables, saved

_ENCODE_BATCH_BYTES = 1 << 21
_WINDOWS_PER_RANGE = 512
_GROUP_MEMBERS, _TOKENS_PER_BUNDLE = 64, 1 << 17
_DOCS_PER_RANGE, _FEWEST_RANGES = 1 << 16, 255
_TURN_COLUMNS = ["queue", "taken_from", "taken", "sequence_id", "offset"]
_TURN_SCHEMA = ", ".join(f"{name} long" for name in _TURN_COLUMNS)

Turn = tuple[int, int, int, int, int]


@dataclass(frozen=True)
class Mixture:
    """Token counts (``tokens``) and positive ``weights`` of queues, in the order in which they are exhausted."""

    tokens: tuple[int, ...]
    weights: tuple[int, ...]

    def schedule(self, windows: range, length: int) -> Iterator[Turn]:
        """Return the turns that fill the windows, as (queue, queue offset, token count, window, window offset)."""
        total = sum(self.tokens)
        return self.share(
            windows.start * length,
            ((i, 0, min(length, total - i * length)) for i in windows),
        )

    def share(
        self, prior_tokens: int, slots: Iterable[tuple[int, int, int]]
    ) -> Iterator[Turn]:
        """Yield the turns that fill (window, offset, capacity) slots, resuming after ``prior_tokens`` tokens.

        Each queue in turn is credited its share of the remaining capacity, emits as many whole tokens as its credit
        allows, and carries the remainder over as its deficit. The last queue's share is all remaining capacity, so
        windows are full, and an exhausted queue's share goes to the queues after it.
        """
        remaining_weights = [*accumulate(reversed(self.weights))][::-1]
        consumed = [0] * len(self.tokens)
        deficits = [0] * len(self.tokens)

        def allocate(capacity: int) -> Iterator[tuple[int, int]]:
            for queue, weight in enumerate(self.weights):
                quota, deficits[queue] = divmod(
                    deficits[queue] + capacity * weight, remaining_weights[queue]
                )
                if taken := min(quota, self.tokens[queue] - consumed[queue]):
                    yield queue, taken
                    consumed[queue] += taken
                    capacity -= taken

        # Credit is additive, so one round over all prior tokens gives the same state as replaying their windows.
        for _ in allocate(prior_tokens):
            pass
        for window, offset, capacity in slots:
            for queue, taken in allocate(capacity):
                yield queue, consumed[queue], taken, window, offset
                offset += taken


def pack(
    docs: DataFrame,
    length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    end_id: int = 1,
    tokenizer: str | None = None,
    quantum: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into sequence pieces. All sequences but the last have ``length`` tokens.

    A document is encoded as its token ids followed by ``end_id``, so a null or empty text is one token. Each token
    belongs to exactly one piece. A piece has ``doc_id``, ``source``, ``doc_tokens``, its ``start`` and ``length`` in
    the document, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers.

    Every source, including null, has its own queue. ``weights`` sets target proportions, which hold until a source is
    exhausted. Null and unlisted sources (by default, all sources) share the weight of the key ``None`` in proportion
    to their token counts. A larger ``quantum``, which must divide ``length``, splits documents less often: sources
    emit whole multiples of it and carry the remainder as deficits. The sequence in which a source ends is then short
    by less than one quantum.

    Empty input returns no rows. A long text is encoded whole, using about 16 times its size in memory. The usual
    ``doc_id`` requirements apply; other columns are ignored.
    """
    if (
        min(length, quantum) < 1
        or length % quantum
        or any(weight <= 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "all weights must be positive, and the length a positive multiple of the quantum"
        )
    spark = docs.sparkSession
    get_vocabulary = load_vocabulary(docs.sparkSession, tokenizer)
    id_type = get_vocabulary().id_type

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _ENCODE_BATCH_BYTES):
            ids, offsets = get_vocabulary().encode(*flatten_bytes(batch["text"]))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            with_counts = batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column("ids", cut(ids, offsets).cast(pa.binary()))

    @F.arrow_udf("binary")
    def cast_to_uint32(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        return cut(data.view(id_type).astype("<u4"), offsets // id_type.itemsize).cast(
            pa.binary()
        )

    texts = select_texts(docs, "source").withColumn(
        "source", F.col("source").cast("string")
    )
    tokens = saved(
        texts.mapInArrow(
            tokenize, "doc_id long, source string, doc_tokens long, ids binary"
        ),
        "tokens",
    )
    with IntermediateTables(spark, "queues") as intermediates:
        doc_sizes = tokens.select(
            "doc_id", "doc_tokens", F.struct("source").alias("origin")
        )
        queues = intermediates.save(
            _build_source_queues(doc_sizes, [*(weights or ())], quantum)
        )
        turns = _schedule_turns(queues, weights, length // quantum)
        with_queue = lookup(
            doc_sizes,
            queues.select("origin", "queue"),
            "origin",
            64 + F.length(F.to_json("origin")),
        )
        queued_docs = _add_queue_offsets(with_queue.drop("origin"), seed)
        layout = saved(
            _split_documents(
                queued_docs, _quanta_to_tokens(turns, queues, quantum), length
            ),
            "packing",
        )

    id_bytes = id_type.itemsize
    piece_sql = f"""struct(p.start AS start, p.length AS length, p.sequence_id AS sequence_id, p.offset AS offset,
                       substring(ids, p.start * {id_bytes} + 1, p.length * {id_bytes}) AS ids)"""
    pieces = tokens.join(hint_sort_merge(layout), "doc_id")
    pieces = pieces.selectExpr(
        "doc_id", "source", "doc_tokens", f"inline(transform(pieces, p -> {piece_sql}))"
    )
    return pieces.withColumn("ids", cast_to_uint32("ids"))


def sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    ``ids`` is padded to ``length`` unless ``n_tokens`` is a power of two.
    """
    assembled = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded = F.rpad("ids", 4 * length, F.lit(pad_id.to_bytes(4, "little")))
    return assembled.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


def _build_source_queues(
    docs: DataFrame, listed_sources: list[str | None], quantum: int
) -> DataFrame:
    """Return each ``origin`` with its size in ``tokens`` and ``quanta``, and its ``queue`` id.

    Ids count up from 0 for unlisted sources and down from -1 for listed ones.
    """
    is_listed = F.col("origin.source").isin(listed_sources).eqNullSafe(True)
    sources = (
        docs.groupBy("origin")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .withColumn("is_listed", is_listed)
    )
    return number_rows(sources, ["is_listed"], ["tokens", "origin"]).selectExpr(
        "origin",
        "tokens",
        f"(tokens - 1) div {quantum} + 1 AS quanta",
        "if(is_listed, ~position, position) AS queue",
    )


def _add_queue_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``queued_at``, each document's token offset in its queue, using prefix sums within and across hash ranges."""
    bits = max(
        docs.count() // _DOCS_PER_RANGE,
        get_parallelism(docs.sparkSession),
        _FEWEST_RANGES,
    ).bit_length()
    docs = docs.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    docs = docs.withColumn("range", F.shiftright("draw", 64 - bits))
    ranges = docs.groupBy("queue", "range").agg(F.sum("doc_tokens").alias("tokens"))
    range_offset = F.sum("tokens").over(
        Window.partitionBy("queue").orderBy("range")
    ) - F.col("tokens")
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("queue", "range").orderBy("draw", "doc_id")
    )
    ranges = hint_sort_merge(ranges.withColumn("before", range_offset))
    joined = docs.withColumn("within", running_total).join(ranges, ["queue", "range"])
    return joined.selectExpr(
        "doc_id", "doc_tokens", "queue", "before + within - doc_tokens AS queued_at"
    )


def _schedule_turns(
    queues: DataFrame, weights: Mapping[str | None, float] | None, length: int
) -> DataFrame:
    """Schedule the turns of all queues, measured in quanta. At the root of the tree, unlisted sources form group 0."""
    root_keys = [
        F.least("queue", F.lit(0)).alias("queue"),
        F.expr("if(queue < 0, origin.source, NULL) AS source"),
    ]
    groups = (
        queues.groupBy(root_keys)
        .agg(F.sum("quanta").alias("quanta"), F.max("queue").alias("last"))
        .collect()
    )
    shares = {
        source: Fraction(str(weight))
        for source, weight in ({None: 1} if weights is None else weights).items()
    }
    if any(row.source not in shares for row in groups):
        raise ValueError(
            "some sources have no weight: list them, or give them a common one under the key None"
        )
    scale = lcm(*(share.denominator for share in shares.values()))
    groups.sort(key=lambda row: (row.quanta / shares[row.source], row.queue))
    mixture = Mixture(
        tuple(row.quanta for row in groups),
        tuple(int(shares[row.source] * scale) for row in groups),
    )
    turns = _schedule_root_turns(
        queues.sparkSession, mixture, [row.queue for row in groups], length
    )

    subtree_sizes = []
    while any(row.last >= _GROUP_MEMBERS ** len(subtree_sizes) for row in groups):
        subtree_sizes.append(_GROUP_MEMBERS ** len(subtree_sizes))
    for subtree_size in reversed(subtree_sizes):
        turns = _schedule_member_turns(turns, queues, subtree_size)
    return turns


def _schedule_root_turns(
    spark: SparkSession, mixture: Mixture, queues: list[int], length: int
) -> DataFrame:
    windows = range(-(-sum(mixture.tokens) // length))

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            yield from _turns_to_batches(
                mixture.schedule(windows[start:][:_WINDOWS_PER_RANGE], length), queues
            )

    num_partitions = min(len(windows) // _WINDOWS_PER_RANGE + 1, get_parallelism(spark))
    return spark.range(0, len(windows), _WINDOWS_PER_RANGE, num_partitions).mapInArrow(
        schedule_ranges, _TURN_SCHEMA
    )


def _schedule_member_turns(
    turns: DataFrame, queues: DataFrame, subtree_size: int
) -> DataFrame:
    """Split each group's turns among members of ``subtree_size`` sources each. Listed sources keep their turns."""

    def schedule_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bundle,) in (batch.to_pylist() for batch in slice_batches(batches, 1)):
            sizes, member_ids = zip(*(member.values() for member in bundle["members"]))
            slots = (slot.values() for slot in bundle["slots"])
            yield from _turns_to_batches(
                Mixture(sizes, sizes).share(bundle["earlier"], slots), member_ids
            )

    members = (
        queues.filter("queue >= 0")
        .groupBy(F.expr(f"queue div {subtree_size} AS number"))
        .agg(F.expr("sum(quanta) size"))
    )
    groups = members.groupBy(F.expr(f"number div {_GROUP_MEMBERS} AS queue"))
    groups = groups.agg(
        F.expr("sort_array(collect_list(struct(size, number))) AS members")
    )
    bundled_turns = turns.withColumn(
        "bundle", F.expr(f"taken_from div {_TOKENS_PER_BUNDLE}")
    )
    bundled_turns = bundled_turns.repartition(
        get_parallelism(turns.sparkSession), "queue", "bundle"
    )
    bundles = bundled_turns.groupBy("queue", "bundle").agg(
        F.expr("min(taken_from) AS earlier"),
        F.expr("max(taken_from + taken) AS size"),
        F.expr("sort_array(collect_list(struct(sequence_id, offset, taken))) AS slots"),
    )
    with_members = lookup(bundles, groups, "queue", 32 * _GROUP_MEMBERS)
    with_members = with_members.withColumn(
        "members", F.expr("nvl(members, array(struct(size, queue AS number)))")
    )
    return with_members.mapInArrow(schedule_bundles, _TURN_SCHEMA)


def _turns_to_batches(
    turns: Iterator[Turn], queues: Iterable[int]
) -> Iterator[pa.RecordBatch]:
    """Convert a mixture's turns to record batches, mapping its local queue indices to the ids in ``queues``."""
    for rows in batched(turns, 1 << 14):
        local_indices, *other_columns = np.array(rows, np.int64).T
        yield pa.record_batch(
            [np.array(queues, np.int64)[local_indices], *other_columns], _TURN_COLUMNS
        )


def _quanta_to_tokens(turns: DataFrame, queues: DataFrame, quantum: int) -> DataFrame:
    """Convert turns from quanta to tokens, closing the gap left when a source's last quantum is partial."""
    if quantum == 1:
        return turns
    with_totals = lookup(turns, queues.select("queue", "tokens"), "queue")
    scaled = with_totals.withColumn("taken_from", F.col("taken_from") * quantum)
    scaled = scaled.withColumn(
        "taken", F.expr(f"least(taken * {quantum}, tokens - taken_from)")
    )
    offset = F.sum("taken").over(
        Window.partitionBy("sequence_id").orderBy("offset")
    ) - F.col("taken")
    return scaled.withColumn("offset", offset).select(_TURN_COLUMNS)


def _split_documents(docs: DataFrame, turns: DataFrame, length: int) -> DataFrame:
    """Split each document into ``pieces``, one per overlapping turn, using a range join with bin size ``length``."""

    def add_bins(df: DataFrame, start_col: str, size_col: str) -> DataFrame:
        bins = F.expr(
            f"sequence({start_col} div {length}, ({start_col} + {size_col} - 1) div {length})"
        )
        return hint_sort_merge(df.withColumn("bin", F.explode(bins)))

    joined = add_bins(docs, "queued_at", "doc_tokens").join(
        add_bins(turns, "taken_from", "taken"), ["queue", "bin"]
    )
    start = "greatest(queued_at, taken_from)"
    end = "least(queued_at + doc_tokens, taken_from + taken)"
    piece_sql = f"""struct({start} - queued_at AS start, {end} - {start} AS length,
                       sequence_id, offset + {start} - taken_from AS offset)"""
    overlaps = joined.filter(f"{start} < {end} AND {start} div {length} = bin")
    return overlaps.groupBy("doc_id").agg(
        F.collect_list(F.expr(piece_sql)).alias("pieces")
    )
