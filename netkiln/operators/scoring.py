"""Model inference on DataFrames. With a broadcast model, scoring is map-only and also works on streams."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from netkiln.functions.arrays import argmax, is_finite_vector
from netkiln.functions.images import is_valid_image
from netkiln.functions.text import Analyzer
from netkiln.nn.arrow import (
    lists_from_matrix,
    network_inputs,
    reindex_tokens,
    take_rows,
    working_batches,
)
from netkiln.nn.model import Model, TaskModel, broadcast_network, map_with_model
from netkiln.nn.network import Network
from netkiln.nn.spec import NetworkSpec
from netkiln.operators.encoding import TokenLookup, encode_tokens
from netkiln.operators.joins import LookupTable

# A regressor with at most this many weights is inlined as a Spark expression. The JVM would not compile a larger one.
INLINE_WEIGHTS = 128

_INLINE_ACTIVATIONS = {None: "{}", "identity": "{}", "relu": "greatest(0D, {})"}


@dataclass(frozen=True)
class TextClassifier:
    """A sequence model bundled with its analyzer, vocabulary and labels.

    ``analyzer`` tokenizes the text, and ``words`` maps tokens to ids. Out-of-vocabulary tokens map to the unknown id,
    or are dropped if ``use_unk`` is false. The lookups are built lazily and cached until ``release``.
    """

    model: Model
    words: DataFrame
    labels: DataFrame
    analyzer: Analyzer = Analyzer()
    use_unk: bool = True

    @cached_property
    def word_ids(self) -> TokenLookup:
        return TokenLookup(self.words)

    @cached_property
    def label_names(self) -> LookupTable:
        return LookupTable(
            self.labels.selectExpr("label_id AS _output", "label AS prediction"),
            ["_output"],
        )

    def release(self) -> None:
        """Release all broadcasts. Any result DataFrame that has not been computed yet must then be recreated."""
        self.model.release()
        if lookup := vars(self).pop("word_ids", None):
            lookup.release()


def is_valid_input(spec: NetworkSpec, df: DataFrame, features_col: str) -> Column:
    """Check that a row's features are valid input for the network."""
    data_type = df.schema[features_col].dataType
    input_size = math.prod(spec.input_shape)
    if spec.reads_sequences:
        return F.size(features_col) > 0
    if spec.reads_images and isinstance(data_type, BinaryType):
        return F.length(features_col) == input_size
    if spec.reads_images and isinstance(data_type.elementType, IntegralType):
        return is_valid_image(features_col, spec.input_shape)
    return is_finite_vector(features_col, input_size)


def _predict(task_model: TaskModel, features: pa.Array) -> pa.Array:
    network = task_model.body
    spec = task_model.body.spec
    if spec.reads_sequences:
        token_ids, features = reindex_tokens(features)
        network = network.with_embedding(task_model.rows[task_model.locate(token_ids)])
    outputs = np.zeros((len(features), spec.n_outputs))
    for rows in working_batches(spec, features):
        outputs[rows] = network.predict(network_inputs(spec, take_rows(features, rows)))
    masked_indices = pa.array(
        np.arange(len(features)), mask=features.is_null().to_numpy(zero_copy_only=False)
    )
    return lists_from_matrix(outputs).take(masked_indices)


def _can_inline(spec: NetworkSpec) -> bool:
    layers_supported = all(
        layer.kind == "dense" and layer.activation in _INLINE_ACTIVATIONS
        for layer in spec.layers
    )
    return (
        layers_supported and not spec.reads_images and spec.n_weights <= INLINE_WEIGHTS
    )


def _with_inline_outputs(
    network: Network, df: DataFrame, features_col: str, output_col: str
) -> DataFrame:
    """Evaluate the network as one projection per layer, so that it runs entirely in Spark's generated code."""
    inputs = {
        f"_input_{i}": F.zeroifnull(F.get(features_col, i))
        for i in range(network.spec.input_shape[0])
    }
    original_cols, df, unit_cols = df.columns, df.withColumns(inputs), list(inputs)
    for index, (layer, tensors) in enumerate(
        zip(network.spec.layers, network.by_layer(network.weights))
    ):
        activations = {}
        for unit, (weights, bias) in enumerate(
            zip(tensors["w"].T.tolist(), tensors["b"].tolist())
        ):
            terms = [
                f"{input_col} * double('{weight}')"
                for input_col, weight in zip(unit_cols, weights)
            ]
            weighted_sum = " + ".join([*terms, f"double('{bias}')"])
            activations[f"_unit_{index}_{unit}"] = F.expr(
                _INLINE_ACTIVATIONS[layer.activation].format(weighted_sum)
            )
        df, unit_cols = df.withColumns(activations), list(activations)
    return df.select(
        *original_cols,
        F.when(F.col(features_col).isNotNull(), F.array(*unit_cols)).alias(output_col),
    )


def with_outputs(
    model: Model,
    df: DataFrame,
    features_col: str = "features",
    output_col: str = "outputs",
    beside: Mapping[str, Model] | None = None,
) -> DataFrame:
    """Replace ``features_col`` with the model's outputs, which are null for rows with invalid features.

    Features are token ids or numeric values. Images may also be unscaled, as integers in 0..255 or as raw bytes.
    ``beside`` maps output column names to additional models that score the same numeric features in the same pass.
    """
    spec, data_type, beside = model.spec, df.schema[features_col].dataType, beside or {}
    if any(
        spec.reads_sequences or other.spec.input_shape != spec.input_shape
        for other in beside.values()
    ):
        raise ValueError(
            "models that run side by side must read vectors or images of one shape"
        )
    validated = df.withColumn(
        features_col,
        F.when(is_valid_input(spec, df, features_col), F.col(features_col)),
    )
    if _can_inline(spec) and not beside:
        return _with_inline_outputs(
            model.network, validated, features_col, output_col
        ).drop(features_col)
    if (
        spec.reads_images
        and isinstance(data_type, ArrayType)
        and isinstance(data_type.elementType, IntegralType)
    ):
        # Valid pixels fit in two bytes, so downcasting halves the size of the batches a task holds in memory.
        validated = validated.withColumn(
            features_col, F.col(features_col).cast("array<smallint>")
        )
    broadcasts = {name: other.shared_weights for name, other in beside.items()}

    def score_batches(
        task: TaskModel, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        task_models = {output_col: task} | {
            name: replace(task, body=bc.value) for name, bc in broadcasts.items()
        }
        for batch in batches:
            for name, task_model in task_models.items():
                batch = batch.append_column(
                    name, _predict(task_model, batch[features_col])
                )
            yield batch.drop_columns(features_col)

    output_fields = (
        StructField(name, ArrayType(DoubleType())) for name in (output_col, *broadcasts)
    )
    schema = StructType([*df.drop(features_col).schema, *output_fields]).toNullable()
    return map_with_model(model, validated, features_col, score_batches, schema)


def predict_values(
    model: Model, df: DataFrame, features_col: str = "features"
) -> DataFrame:
    """Replace ``features_col`` with a regressor's ``prediction``: a scalar, or an array for a multi-output model."""
    scored = with_outputs(model, df, features_col, "prediction")
    return (
        scored.withColumn("prediction", F.col("prediction")[0])
        if model.spec.n_outputs == 1
        else scored
    )


def predict_classes(
    model: Model, df: DataFrame, features_col: str = "features"
) -> DataFrame:
    """Replace ``features_col`` with ``probabilities``, the top class as ``prediction``, and its ``confidence``."""
    scored = with_outputs(model, df, features_col, "probabilities")
    return scored.withColumns(
        {
            "prediction": argmax("probabilities"),
            "confidence": F.array_max("probabilities"),
        }
    )


def predict_text(
    classifier: TextClassifier,
    df: DataFrame,
    tokens_col: str = "tokens",
    ids: str | None = None,
) -> DataFrame:
    """Replace ``tokens_col`` with the most probable label as ``prediction`` and its ``confidence``.

    Both are null if no tokens remain after encoding. If ``ids`` is given, the token ids are kept in that column.
    """
    encoded = encode_tokens(
        df, classifier.word_ids, classifier.use_unk, tokens_col, "features"
    ).drop(tokens_col)
    scored = predict_classes(
        classifier.model, encoded.withColumn(ids, F.col("features")) if ids else encoded
    )
    outputs = scored.withColumnRenamed("prediction", "_output").drop("probabilities")
    return classifier.label_names.join(
        outputs, spread_by="confidence", how="left"
    ).drop("_output")


def activation_stats(
    network: Network, df: DataFrame, features_col: str = "features", eps: float = 1e-9
) -> DataFrame:
    """Compute per-layer activation statistics over the valid rows. Values below ``eps`` count as zeros."""
    spec = network.spec
    broadcast = broadcast_network(df.sparkSession, network.with_settings(updater="sgd"))

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partials = [
                (
                    index,
                    out.size,
                    float(out.sum()),
                    float(np.vdot(out, out)),
                    float(out.max()),
                    int((out < eps).sum()),
                )
                for rows in working_batches(spec, batch[0])
                for index, out in enumerate(
                    broadcast.value.activations(
                        network_inputs(spec, take_rows(batch[0], rows))
                    )
                )
            ]
            yield pa.record_batch(
                [*zip(*partials)], ["layer", "n", "total", "squares", "peak", "zeros"]
            )

    inputs = df.filter(is_valid_input(spec, df, features_col)).select(features_col)
    partials = inputs.mapInArrow(
        compute_partial_stats,
        "layer long, n long, total double, squares double, peak double, zeros long",
    )
    n = F.sum("n")
    mean = F.sum("total") / n
    layer_stats = partials.groupBy(F.col("layer").cast("int").alias("layer")).agg(
        n.alias("n_values"),
        mean.alias("mean"),
        F.sqrt(F.greatest(F.sum("squares") / n - mean * mean, F.lit(0.0))).alias(
            "stddev"
        ),
        F.max("peak").alias("max_value"),
        (F.sum("zeros") / n).alias("zero_share"),
    )
    layer_kind = F.lit([layer.kind for layer in spec.layers])[F.col("layer")]
    return layer_stats.select(
        "layer", layer_kind.alias("kind"), *layer_stats.columns[1:]
    )
