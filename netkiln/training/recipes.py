"""Training entry points for each model family: text classifiers, image classifiers and regressors."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkiln.nn import presets
from netkiln.nn.model import (
    Model,
    derive_embedding_rows,
    init_model,
    grow_embedding,
    grow_outputs,
)
from netkiln.nn.spec import NetworkSpec
from netkiln.operators.encoding import (
    FIRST_WORD_ID,
    TokenLookup,
    encode_examples,
    encode_tokens,
)
from netkiln.operators.scoring import TextClassifier
from netkiln.operators.vocabulary import (
    build_vocabularies,
    extend_vocabulary,
    label_counts,
    token_counts,
    vocabulary_size,
)
from netkiln.runtime import run_concurrently, materialize
from netkiln.training.descent import MaterializedBatches, run_gradient_descent
from netkiln.training.fit import FitResult, fit_network
from netkiln.training.shallow import fit_shallow_network, is_shallow
from netkiln.training.shares import Schedule

# Lookahead pays off for many steps of a narrow network; its moment matrices grow quadratically with the width.
_LOOKAHEAD_MAX_WEIGHTS = 32


def build_text_classifier(
    examples: DataFrame,
    min_count: int = 1,
    max_words: int | None = None,
    seed: int = presets.TEXT_SEED,
    **network,
) -> TextClassifier:
    """Build vocabularies from ``label`` and ``tokens``, and initialize a matching untrained ``text_lstm``."""
    return init_text_classifier(
        *build_vocabularies(examples, min_count, max_words), seed, **network
    )


def init_text_classifier(
    words: DataFrame, labels: DataFrame, seed: int = presets.TEXT_SEED, **network
) -> TextClassifier:
    n_classes = vocabulary_size(labels)
    if not n_classes:
        raise ValueError("there are no labelled texts to train on")
    spec = presets.text_lstm(
        FIRST_WORD_ID + vocabulary_size(words), n_classes, **network
    )
    return TextClassifier(init_model(words.sparkSession, spec, seed), words, labels)


def extend_text_classifier(
    classifier: TextClassifier, examples: DataFrame, seed: int = presets.TEXT_SEED
) -> TextClassifier:
    """Add the examples' out-of-vocabulary words and labels, preserving all existing indices and weights."""
    words, labels = run_concurrently(
        examples.sparkSession,
        lambda: extend_vocabulary(classifier.words, token_counts(examples), "token"),
        lambda: extend_vocabulary(classifier.labels, label_counts(examples), "label"),
    )
    model = grow_embedding(
        examples.sparkSession,
        classifier.model,
        FIRST_WORD_ID + vocabulary_size(words),
        seed,
    )
    return replace(
        classifier,
        model=grow_outputs(model, vocabulary_size(labels)),
        words=words,
        labels=labels,
    )


def add_ngram_embeddings(
    classifier: TextClassifier, texts: DataFrame, max_ngram_size: int
) -> TextClassifier:
    """Enable n-gram features, adding an embedding for every out-of-vocabulary term in the ``text`` column.

    A new term's embedding is the mean of its words' embeddings, with unseen words mapped to the unknown token.
    Existing indices and weights are preserved. New embeddings are always computed on the executors.
    """
    analyzer = replace(classifier.analyzer, longest_ngram=max_ngram_size)
    words = extend_vocabulary(
        classifier.words, token_counts(texts.select(analyzer("text").alias("tokens")))
    )
    new_terms = words.filter(F.col("token_id") >= classifier.model.spec.embedding_rows)
    encoded_terms = encode_tokens(
        new_terms.withColumn("tokens", F.split("token", " ")),
        classifier.word_ids,
        output="features",
    )
    model = derive_embedding_rows(
        classifier.model, encoded_terms, FIRST_WORD_ID + vocabulary_size(words)
    )
    return replace(classifier, model=model, words=words, analyzer=analyzer)


def fit_text_classifier(
    examples: DataFrame,
    classifier: TextClassifier,
    schedule: Schedule,
    evaluate: bool = False,
    **options,
) -> tuple[TextClassifier, FitResult]:
    """Train on rows of ``id``, ``label`` and ``tokens``, skipping those with no tokens left after encoding.

    If ``evaluate`` is set, evaluate on the training set after each epoch. ``options`` are passed to ``fit_network``.
    """
    token_lookup = TokenLookup(classifier.words)
    encoded = materialize(
        encode_examples(examples, token_lookup, classifier.labels, classifier.use_unk)
    )
    token_lookup.release()
    encoded = encoded.filter(F.size("features") > 0)
    result = fit_network(
        encoded,
        classifier.model,
        schedule,
        evaluate_on=encoded if evaluate else None,
        **options,
    )
    return replace(classifier, model=result.model), result


def fit_image_classifier(
    examples: DataFrame,
    spec_or_model: NetworkSpec | Model,
    schedule: Schedule,
    **options,
) -> FitResult:
    """Train a new or saved network on ``image_training_examples`` rows. ``options`` are passed to ``fit_network``."""
    model = (
        spec_or_model
        if isinstance(spec_or_model, Model)
        else init_model(examples.sparkSession, spec_or_model, presets.IMAGE_SEED)
    )
    return fit_network(examples, model, schedule, **options)


def fit_mlp_regressor(examples: DataFrame, model: Model, steps: int) -> Model:
    """Run full-batch gradient descent on ``features`` and ``label``. Empty input returns the model unchanged."""
    if examples.isEmpty():
        return model
    if is_shallow(model.spec) and model.spec.n_weights <= _LOOKAHEAD_MAX_WEIGHTS:
        return Model(fit_shallow_network(examples, model.network, steps))
    (result,) = run_gradient_descent(
        MaterializedBatches(examples.select("features", "label")),
        [model.network],
        steps,
    )
    return Model(result.network)


class _ScalingStats(NamedTuple):
    """The element-wise mean and standard deviation of an array column."""

    centre: np.ndarray
    spread: np.ndarray

    @staticmethod
    def measure(col_name: str, width: int) -> Column:
        values = [F.col(col_name)[index] for index in range(width)]
        # Detect constants by comparing min and max, since rounding error can make their standard deviation nonzero.
        stddevs = (
            F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(1.0)
            for value in values
        )
        return F.array(
            F.array(*(F.zeroifnull(F.avg(value)) for value in values)),
            F.array(*stddevs),
        )

    def standardize(self, col_name: str) -> Column:
        indexed_stats = enumerate(zip(self.centre.tolist(), self.spread.tolist()))
        return F.array(
            *(
                (F.col(col_name)[index] - mean) / stddev
                for index, (mean, stddev) in indexed_stats
            )
        ).alias(col_name)


def fit_standardized_regressor(
    examples: DataFrame, spec: NetworkSpec, schedule: Schedule, **options
) -> Model:
    """Train a new regressor on unscaled columns using parameter averaging.

    Features and targets are standardized for training. The scaling is then folded into the first and the last
    layer, so the returned model takes raw features and predicts in the targets' units.
    """
    stats_df = examples.agg(
        _ScalingStats.measure("features", *spec.input_shape),
        _ScalingStats.measure("label", spec.n_outputs),
    )
    feature_stats, label_stats = (
        _ScalingStats(*np.array(stats)) for stats in stats_df.first()
    )
    standardized = examples.select(
        "id", feature_stats.standardize("features"), label_stats.standardize("label")
    )
    initial_model = init_model(examples.sparkSession, spec, presets.REGRESSOR_SEED)
    network = fit_network(
        standardized, initial_model, schedule, **options
    ).model.network.with_settings(updater="sgd")

    layers = network.by_layer(network.weights)
    first_layer, last_layer = layers[0], layers[-1]
    first_layer["w"] /= feature_stats.spread[:, None]
    first_layer["b"] -= feature_stats.centre @ first_layer["w"]
    last_layer["w"] *= label_stats.spread
    last_layer["b"][:] = last_layer["b"] * label_stats.spread + label_stats.centre
    return Model(network)
