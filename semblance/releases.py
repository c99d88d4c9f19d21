"""Register and load released models: single artifacts that embed images and serve recommendations."""

import uuid
from typing import Any

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from semblance.layout import NUM_RECOMMENDATIONS
from semblance.model.embedding import EMBEDDING_NOISE
from semblance.model.estimator import EmbedderModel
from semblance.model.network import Weights
from semblance.model.registry import (
    SERVED_MODEL,
    latest_version,
    latest_versions,
    registry_entry,
)
from semblance.neighbors.metrics import Euclidean
from semblance.neighbors.probes import find_neighbors
from semblance.operators.recommend import recommendation_lists, recommended_ids
from semblance.operators.search import as_corpus
from semblance.scratch import materialize
from semblance.store.vector_index import Snapshot
from semblance.store.workspace import DEFAULT_INDEX, Workspace

REGISTRY = "model_versions"

_METRIC = Euclidean(EMBEDDING_NOISE)


class SimilarityModel(EmbedderModel):
    """An embedding model linked to its vector index. The saved model stores both the weights and the index location."""

    workspace = Param(
        Params._dummy(),
        "workspace",
        "the folder that holds the index",
        TypeConverters.toString,
    )
    indexName = Param(
        Params._dummy(), "indexName", "the index's name there", TypeConverters.toString
    )
    version = Param(
        Params._dummy(),
        "version",
        "the version that made the indexed vectors",
        TypeConverters.toInt,
    )
    listLength = Param(
        Params._dummy(), "listLength", "ids in an answer", TypeConverters.toInt
    )
    requestSchema = Param(
        Params._dummy(),
        "requestSchema",
        "the columns of a request",
        TypeConverters.toString,
    )
    responseSchema = Param(
        Params._dummy(),
        "responseSchema",
        "the columns of a response",
        TypeConverters.toString,
    )

    def __init__(self, weights: Weights | None = None, **params: Any):
        super().__init__(weights, **params)
        self._setDefault(
            indexName=DEFAULT_INDEX,
            listLength=NUM_RECOMMENDATIONS,
            requestSchema="image_id bigint",
            responseSchema="image_id bigint, recommended_image_ids array<bigint>",
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return the exact nearest neighbors of each distinct requested id in the index, excluding self-matches."""
        snapshot = self._snapshot(requests_df.sparkSession)
        ids_df = requests_df.to(self._schema("requestSchema"))
        options = {
            "k": self.getOrDefault("listLength"),
            "metric": _METRIC,
            "probing": snapshot.probing(reach=1.0),
        }
        return recommended_ids(recommendation_lists(snapshot, ids_df, **options)).to(
            self._schema("responseSchema")
        )

    def answer_pictures(self, images_df: DataFrame) -> DataFrame:
        """Replace each row's image with its nearest ``recommended_image_ids``. The image need not be indexed."""
        snapshot = self._snapshot(images_df.sparkSession)
        embedded_df = self.transform(images_df).drop(self.getInputCol())
        queries_df = materialize(
            embedded_df.withColumnRenamed(self.getOutputCol(), "vector")
        )
        queries_df = queries_df.withColumn("k", F.lit(self.getOrDefault("listLength")))
        probing = snapshot.probing(reach=1.0)
        return recommended_ids(
            find_neighbors(queries_df, as_corpus(snapshot, probing), probing, _METRIC)
        )

    def _snapshot(self, spark: SparkSession) -> Snapshot:
        """Return the latest index snapshot for this model version. Other versions use different embedding spaces."""
        index = Workspace(spark, self.getOrDefault("workspace")).index(
            self.getOrDefault("indexName")
        )
        for index_version in range(index.snapshot().version, 0, -1):
            if (
                snapshot := index.snapshot(index_version)
            ).model_version == self.getOrDefault("version"):
                return snapshot
        raise LookupError(
            f"{index.storage.folder} never held vectors of version {self.getOrDefault('version')}"
        )

    def _schema(self, param_name: str) -> StructType:
        return StructType.fromDDL(self.getOrDefault(param_name))


def get_next_version(workspace: Workspace, model_name: str = SERVED_MODEL) -> int:
    """Return the model's highest registered version plus one, or 1 if it is not registered."""
    registry = workspace.table(REGISTRY)
    return (registry.latest() and latest_version(registry.read(), model_name) or 0) + 1


def register_model(
    workspace: Workspace, weights: Weights, version: int, model_name: str = SERVED_MODEL
) -> None:
    """Save the model, then add it to the registry. Its vectors must already be published under ``version``."""
    run_id = uuid.uuid4().hex
    SimilarityModel(weights, workspace=workspace.folder, version=version).save(
        workspace.path(f"models/{run_id}")
    )
    workspace.table(REGISTRY).append(
        registry_entry(workspace.spark, version, run_id, model_name)
    )


def load_latest_model(
    workspace: Workspace, model_name: str = SERVED_MODEL
) -> SimilarityModel:
    """Load the highest registered version of a model."""
    entry = latest_versions(
        workspace.table(REGISTRY).read().filter(F.col("model_name") == model_name)
    ).first()
    if entry is None:
        raise LookupError(f"no model is registered as {model_name}")
    return SimilarityModel.load(workspace.path(f"models/{entry.run_id}"))
