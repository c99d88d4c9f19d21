"""``pyspark.ml`` pipeline stages for the embedding network: an estimator for training and a model for inference."""

from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasLabelCol,
    HasOutputCol,
    HasSeed,
    HasValidationIndicatorCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.layout import CLASSES
from semblance.model.embedding import embedding
from semblance.model.loss import assign_batches
from semblance.model.network import Weights
from semblance.model.separation import Separation
from semblance.model.training import TrainingConfig, fit_embedder
from semblance.model.weights import from_tensor_rows, to_tensor_rows
from semblance.scratch import materialize, new_folder
from semblance.session import ship_package
from semblance.sources.tables import Table

# Params that map directly to TrainingConfig fields without conversion.
_RECIPE_FIELDS = {
    "perClass": "per_class",
    "learningRate": "learning_rate",
    "epochs": "epochs",
    "batchesPerEpoch": "batches_per_epoch",
    "dropout": "dropout",
    "denseOnly": "dense_only",
    "workers": "workers",
    "localSteps": "local_steps",
    "seed": "seed",
}


def _param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _ColumnParams(HasInputCol, HasOutputCol):
    def __init__(self):
        super().__init__()
        self._setDefault(inputCol="pixels", outputCol="embedding")

    def setParams(self, **params: Any) -> Self:
        return self._set(**params)


class EmbedderModel(Model, _ColumnParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds an L2-normalized embedding of each row's image. Weights are saved with the model, one row per tensor."""

    def __init__(self, weights: Weights | None = None, **params: Any):
        super().__init__()
        self.weights = weights
        self.setParams(**params)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(spark := dataset.sparkSession)
        return dataset.withColumn(
            self.getOutputCol(), embedding(spark, self.weights, self.getInputCol())
        )


class Embedder(
    Estimator,
    _ColumnParams,
    HasLabelCol,
    HasSeed,
    HasValidationIndicatorCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Trains the network on labelled images with unique ids; see ``fit_embedder`` and ``TrainingConfig``.

    Rows where ``validationIndicatorCol`` is true are evaluated after every epoch and excluded from weight updates.
    """

    idCol = _param(
        "idCol", "the column of whole-number image ids", TypeConverters.toString
    )
    classes = _param(
        "classes", "the labels that are learnt from", TypeConverters.toListInt
    )
    classesPerBatch = _param(
        "classesPerBatch", "classes in a batch, or 0 for all", TypeConverters.toInt
    )
    perClass = _param(
        "perClass", "images of each class in a batch", TypeConverters.toInt
    )
    learningRate = _param("learningRate", "Adam's step size", TypeConverters.toFloat)
    epochs = _param("epochs", "the most epochs to run", TypeConverters.toInt)
    batchesPerEpoch = _param(
        "batchesPerEpoch", "batches in an epoch", TypeConverters.toInt
    )
    dropout = _param(
        "dropout",
        "the share of activations dropped after each pooling",
        TypeConverters.toFloat,
    )
    denseOnly = _param(
        "denseOnly", "whether the convolutions are frozen", TypeConverters.toBoolean
    )
    workers = _param("workers", "tasks that train side by side", TypeConverters.toInt)
    localSteps = _param(
        "localSteps",
        "steps of each worker between two averagings",
        TypeConverters.toInt,
    )
    goal = _param(
        "goal",
        "the accuracy and gap that end training, or empty for none",
        TypeConverters.toListFloat,
    )
    goalOnValidation = _param(
        "goalOnValidation",
        "whether validation rows must meet it",
        TypeConverters.toBoolean,
    )
    initialModel = _param(
        "initialModel",
        "a saved model to start from, if not at random",
        TypeConverters.toString,
    )
    runFolder = _param(
        "runFolder",
        "where each epoch is saved, so that a stopped fit resumes",
        TypeConverters.toString,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            idCol="image_id", goalOnValidation=False, initialModel="", runFolder=""
        )
        self._setDefault(**_recipe_to_params(TrainingConfig()))
        self.setParams(**params)

    @classmethod
    def following(cls, config: TrainingConfig, **params: Any) -> Self:
        return cls(**_recipe_to_params(config), **params)

    def recipe(self) -> TrainingConfig:
        get_param = self.getOrDefault
        direct_fields = {
            field: get_param(name) for name, field in _RECIPE_FIELDS.items()
        }
        goal = Separation(*get_param("goal")) if get_param("goal") else None
        return TrainingConfig(
            tuple(get_param("classes")),
            get_param("classesPerBatch") or None,
            goal=goal,
            **direct_fields,
        )

    def _fit(self, dataset: DataFrame) -> EmbedderModel:
        spark = dataset.sparkSession
        get_param = self.getOrDefault
        ship_package(spark)

        def select_image_columns(df: DataFrame) -> DataFrame:
            columns = (
                F.col(get_param("idCol")).cast("bigint"),
                F.col(self.getLabelCol()).cast("int"),
                self.getInputCol(),
            )
            return df.select(*columns).toDF("image_id", "label", "pixels")

        validation_batches = held_out = None
        if self.isSet("validationIndicatorCol"):
            is_validation = F.col(self.getValidationIndicatorCol()).eqNullSafe(True)
            dataset, validation_df = dataset.filter(
                ~is_validation
            ), select_image_columns(dataset.filter(is_validation))
            validation_batches = materialize(assign_batches(validation_df, CLASSES))
            held_out = validation_df if get_param("goalOnValidation") else None
        checkpoint_table = Table(
            spark, get_param("runFolder") or new_folder(spark, "training")
        )
        initial_weights = (
            EmbedderModel.load(get_param("initialModel")).weights
            if get_param("initialModel")
            else None
        )
        weights = fit_embedder(
            select_image_columns(dataset),
            checkpoint_table,
            self.recipe(),
            initial_weights,
            validation_batches,
            held_out=held_out,
        )
        return self._copyValues(EmbedderModel(weights))


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        to_tensor_rows(
            self.sparkSession, {"weights": self.instance.weights}
        ).write.parquet(f"{path}/weights")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> EmbedderModel:
        model = super().load(path)
        model.weights = from_tensor_rows(
            self.sparkSession.read.parquet(f"{path}/weights").toArrow()
        )
        return model


def _recipe_to_params(config: TrainingConfig) -> dict[str, Any]:
    optional_params = {
        "classesPerBatch": config.classes_per_batch or 0,
        "goal": [*(config.goal or ())],
    }
    direct_params = {
        name: getattr(config, field) for name, field in _RECIPE_FIELDS.items()
    }
    return direct_params | optional_params | {"classes": [*config.classes]}
