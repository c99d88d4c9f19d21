"""Streaming queries that serve recommendation and search requests and monitor request outcomes.

Writes are idempotent: each commits its batch ID together with its rows, so a replayed micro-batch is a no-op.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from semblance.neighbors.probes import CellChoice
from semblance.operators.joins import lookup
from semblance.operators.recommend import lists_for, recommended_ids
from semblance.operators.requests import explode_requested_ids, hourly_outcomes
from semblance.operators.search import search_responses
from semblance.scratch import materialize
from semblance.store.vector_index import Snapshot, VectorIndex
from semblance.store.workspace import Workspace
from semblance.streaming.runner import is_new_batch, start

# Maps a DataFrame of image_id to (image_id, recommended_image_ids) for the IDs that can be
# served. The result is read more than once.
Recommender = Callable[[DataFrame], DataFrame]

ANSWERS = "answers"
LISTS = "served_lists"
RESPONSES = "search_responses"
OUTCOMES = "request_outcomes"

_RECOMMEND_RESPONSES_SCHEMA = "request_id bigint, image_id bigint, recommended_image_ids array<bigint>, index_version bigint, model_version int"
_RECOMMENDATIONS_SCHEMA = "image_id bigint, recommended_image_ids array<bigint>"
_SEARCH_RESPONSES_SCHEMA = "search_id bigint, status string, image_ids array<bigint>"
_OUTCOMES_SCHEMA = "request_day date, request_hour int, outcome string, requests bigint"
_RECOMMENDATION_ROW_BYTES = 96


class LiveIndex:
    """Provides the latest index snapshot to each micro-batch. Centroids are loaded once per version."""

    def __init__(self, index: VectorIndex):
        self._index = index
        self._snapshot = index.snapshot()

    def current(self) -> Snapshot:
        if self._index.storage.version().number != self._snapshot.version:
            self._snapshot = self._index.snapshot()
        return self._snapshot


def make_live_index_recommender(
    workspace: Workspace, probes: int | None = None
) -> Recommender:
    """Build a recommender that queries the latest snapshot as of each batch's start and tags results with its version.

    Search is exact unless ``probes`` sets the number of cells to probe. Results are cached by ID in the ``LISTS`` table
    until the index version changes. Each batch reads only the buckets for its IDs and searches only for cache misses.
    """
    index = LiveIndex(workspace.index())
    cache_table = workspace.keyed_table(LISTS, ["image_id"])

    def recommend(ids_df: DataFrame) -> DataFrame:
        snapshot = index.current()
        if cache_table.properties().get("made_with") != [snapshot.version, probes]:
            cache_table.commit(
                [],
                StructType.fromDDL(_RECOMMENDATIONS_SCHEMA),
                made_with=[snapshot.version, probes],
            )
        requested_df = materialize(ids_df.select("image_id").distinct())
        recommendations_df = cache_table.matching(requested_df)
        uncached_df = materialize(
            snapshot.lookup(
                requested_df.join(recommendations_df, "image_id", "left_anti")
            )
        )
        if not uncached_df.isEmpty():
            computed_df = materialize(
                recommended_ids(
                    lists_for(
                        uncached_df,
                        snapshot,
                        probing=_select_probe_cells(snapshot, probes),
                    )
                )
            )
            cache_table.merge(computed_df)
            recommendations_df = recommendations_df.union(computed_df)
        return _with_versions(recommendations_df, snapshot)

    return recommend


def make_precomputed_recommender(workspace: Workspace) -> Recommender:
    """Build a recommender that joins each batch to the latest precomputed results, reading only matching buckets."""
    table = workspace.recommendation_table()
    return lambda ids_df: recommended_ids(
        table.matching(materialize(ids_df.select("image_id").distinct()))
    )


def make_synced_recommender(workspace: Workspace) -> Recommender:
    """Like ``make_precomputed_recommender``, but sync to the current index version first and tag results with it.

    Unlike ``make_live_index_recommender``, this retains recommendations unaffected by an index sync, so it suits
    frequent, small index updates. It must be the only writer of the precomputed recommendations.
    """
    index = LiveIndex(workspace.index())
    table = workspace.recommendation_table()
    recommend_precomputed = make_precomputed_recommender(workspace)

    def recommend(ids_df: DataFrame) -> DataFrame:
        snapshot = index.current()
        table.sync(snapshot)
        return _with_versions(recommend_precomputed(ids_df), snapshot)

    return recommend


def answer_requests(
    requests: DataFrame,
    recommender: Recommender,
    workspace: Workspace,
    available_now: bool = True,
) -> StreamingQuery:
    """Deduplicate requests and append one row per request and servable image ID to the ``ANSWERS`` table."""
    answers_table = workspace.table(ANSWERS)
    answers_table.create(StructType.fromDDL(_RECOMMEND_RESPONSES_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(answers_table, batch_id):
            answers_df = lookup(
                batch_df, recommender(batch_df), "image_id", _RECOMMENDATION_ROW_BYTES
            )
            answers_table.append(
                answers_df.filter("recommended_image_ids IS NOT NULL"), batch=batch_id
            )

    requested_df = explode_requested_ids(
        _deduplicate_requests(requests.select("request_id", "body")), "request_id"
    )
    return start(
        requested_df,
        workspace.path("progress/answer_requests"),
        process_batch,
        available_now,
    )


def answer_searches(
    searches: DataFrame, workspace: Workspace, probes: int | None = None
) -> StreamingQuery:
    """Append one response per search, including rejected searches, to the ``RESPONSES`` table.

    The workspace's index must have a ``label``. Search is exact unless ``probes`` sets the number of cells to probe.
    """
    index = LiveIndex(workspace.index())
    responses_table = workspace.table(RESPONSES)
    responses_table.create(StructType.fromDDL(_SEARCH_RESPONSES_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(responses_table, batch_id):
            snapshot = index.current()
            probe_cells = _select_probe_cells(snapshot, probes, all_copies=True)
            responses_table.append(
                search_responses(batch_df, snapshot, probe_cells), batch=batch_id
            )

    return start(searches, workspace.path("progress/answer_searches"), process_batch)


def count_outcomes(
    requests: DataFrame, known_ids: DataFrame, workspace: Workspace
) -> StreamingQuery:
    """Maintain hourly counts in the ``OUTCOMES`` table. Each request counts once, by ``received_at``, however late."""
    outcomes_table = workspace.table(OUTCOMES)
    outcomes_table.create(StructType.fromDDL(_OUTCOMES_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(outcomes_table, batch_id):
            counts_df = outcomes_table.read().unionByName(
                hourly_outcomes(batch_df, known_ids)
            )
            totals_df = counts_df.groupBy("request_day", "request_hour", "outcome").agg(
                F.sum("requests").alias("requests")
            )
            outcomes_table.replace(totals_df, batch=batch_id)

    deduplicated_df = _deduplicate_requests(
        requests.select("request_id", "received_at", "body")
    )
    return start(
        deduplicated_df, workspace.path("progress/count_outcomes"), process_batch
    )


def _with_versions(recommendations_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    version_columns = {
        "index_version": F.lit(snapshot.version).cast("bigint"),
        "model_version": F.lit(snapshot.model_version).cast("int"),
    }
    return recommendations_df.withColumns(version_columns)


def _select_probe_cells(
    snapshot: Snapshot, probes: int | None, all_copies: bool = False
) -> CellChoice:
    return (
        snapshot.probing(reach=1.0)
        if probes is None
        else snapshot.probes(probes, all_copies)
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id`` over the lifetime of the stream.

    Streaming ``dropDuplicates`` has no map-side combine, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
            )

    return requests.mapInArrow(deduplicate_batches, requests.schema).dropDuplicates(
        ["request_id"]
    )
