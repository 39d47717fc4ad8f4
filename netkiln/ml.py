"""``pyspark.ml`` wrappers for the networks, for use with pipelines, parameter grids and Spark evaluators."""

from __future__ import annotations

import json
from dataclasses import asdict, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasHandleInvalid,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from netkiln.functions.arrays import argmax, is_finite_vector
from netkiln.functions.images import is_valid_label
from netkiln.nn import model as nn
from netkiln.nn.spec import NetworkSpec
from netkiln.operators.numbering import with_content_ids
from netkiln.operators.scoring import is_valid_input, with_outputs
from netkiln.sources.models import read_model, write_model
from netkiln.training.fit import fit_network
from netkiln.training.shares import (
    DEFAULT_AVERAGING_FREQUENCY,
    DEFAULT_WORKERS,
    Schedule,
)


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _NetworkColumns(HasFeaturesCol, HasPredictionCol, HasProbabilityCol):
    def _features(self, df: DataFrame) -> Column:
        col_name = self.getFeaturesCol()
        return (
            vector_to_array(F.col(col_name))
            if isinstance(df.schema[col_name].dataType, VectorUDT)
            else F.col(col_name)
        )


class NetworkEstimator(
    Estimator,
    _NetworkColumns,
    HasHandleInvalid,
    HasLabelCol,
    HasMaxIter,
    HasSeed,
    HasStepSize,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Trains a network from scratch using parameter averaging.

    Features can be ML vectors or any type that ``with_outputs`` accepts. ``maxIter`` is the number of epochs, and
    ``stepSize``, if set, overrides the spec's learning rate. Rows with a null label are dropped. Rows whose features
    or label are invalid for the network raise an error, or are dropped if ``handleInvalid`` is ``skip``.
    """

    network = _param("network", "the NetworkSpec as JSON", TypeConverters.toString)
    batchSize = _param("batchSize", "examples per minibatch", TypeConverters.toInt)
    averagingFrequency = _param(
        "averagingFrequency", "minibatches between two averagings", TypeConverters.toInt
    )
    numWorkers = _param(
        "numWorkers",
        "the most copies that train between two averagings",
        TypeConverters.toInt,
    )

    def __init__(self, spec: NetworkSpec | None = None, **params):
        super().__init__()
        self._setDefault(maxIter=1, seed=0, batchSize=32, handleInvalid="error")
        self._setDefault(
            averagingFrequency=DEFAULT_AVERAGING_FREQUENCY, numWorkers=DEFAULT_WORKERS
        )
        self._set(**params)
        if spec:
            self._set(network=json.dumps(asdict(spec)))

    def _examples(self, dataset: DataFrame, spec: NetworkSpec) -> DataFrame:
        """Return validated training examples with content-based ids, so results are independent of partitioning."""
        label = F.col(self.getLabelCol())
        if not spec.classifies and not isinstance(
            dataset.schema[self.getLabelCol()].dataType, ArrayType
        ):
            label = F.array(label)
        cast_label = label.cast("double" if spec.classifies else "array<double>").alias(
            "label"
        )
        examples_df = dataset.dropna(subset=[self.getLabelCol()]).select(
            self._features(dataset).alias("features"), cast_label
        )
        examples_df = with_content_ids(examples_df)
        label = F.col("label")
        is_valid = is_valid_input(spec, examples_df, "features")
        if spec.reads_sequences:
            is_valid &= F.forall(
                "features",
                lambda token_id: token_id.between(0, spec.embedding_rows - 1),
            )
        if spec.classifies:
            is_valid = (
                is_valid & is_valid_label(label, spec.n_outputs) & (label % 1 == 0)
            )
            label = label.cast("int")
        else:
            is_valid &= is_finite_vector(label, spec.n_outputs)
        if self.getHandleInvalid() != "skip" and (
            invalid_count := examples_df.filter(
                ~F.coalesce(is_valid, F.lit(False))
            ).count()
        ):
            raise ValueError(
                f"{invalid_count} rows have features or a label that do not fit the network"
            )
        return examples_df.filter(is_valid).withColumn("label", label)

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        spec = NetworkSpec.from_dict(json.loads(self.getOrDefault(self.network)))
        if self.isSet(self.stepSize):
            spec = replace(spec, learning_rate=self.getStepSize())
        schedule_args = map(
            self.getOrDefault,
            (self.batchSize, self.averagingFrequency, self.numWorkers),
        )
        schedule = Schedule(*schedule_args, seed=self.getSeed())
        initial_model = nn.init_model(dataset.sparkSession, spec, self.getSeed())
        fit_result = fit_network(
            self._examples(dataset, spec), initial_model, schedule, self.getMaxIter()
        )
        return self._copyValues(NetworkModel(fit_result.model))


class NetworkModel(Model, _NetworkColumns, MLReadable, MLWritable):
    """Scores rows with a trained or loaded model, adding a prediction column and, for classifiers, probabilities."""

    def __init__(self, model: nn.Model | None = None):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = with_outputs(
            self.model,
            dataset.withColumn("_inputs", self._features(dataset)),
            "_inputs",
            "_outputs",
        )
        spec, outputs = self.model.spec, F.col("_outputs")
        if spec.classifies:
            probabilities = F.when(outputs.isNotNull(), array_to_vector(outputs))
            output_cols = {
                self.getProbabilityCol(): probabilities,
                self.getPredictionCol(): argmax(outputs).cast("double"),
            }
        else:
            output_cols = {
                self.getPredictionCol(): outputs[0] if spec.n_outputs == 1 else outputs
            }
        return scored_df.withColumns(output_cols).drop("_outputs")

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        write_model(self.sparkSession, self.instance.model, f"{path}/model")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> NetworkModel:
        stage = super().load(path)
        stage.model = read_model(self.sparkSession, f"{path}/model")
        return stage
