"""Jobs that fit feed-forward regressors to numeric tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.functions.arrays import all_finite
from netkiln.jobs.reports import summarize_model
from netkiln.nn import presets
from netkiln.nn.model import Model, init_model
from netkiln.operators.evaluation import regression_errors
from netkiln.operators.examples import dense_status
from netkiln.operators.numbering import with_content_ids
from netkiln.operators.scoring import predict_values
from netkiln.runtime import run_concurrently, materialize, create_small_df
from netkiln.sources.commits import quarantine, read_table, write_table
from netkiln.sources.examples import require_columns
from netkiln.sources.models import load_model, save_model
from netkiln.sources.tables import spread_distinct
from netkiln.training.descent import (
    MaterializedBatches,
    run_gradient_descent,
    compute_full_gradients,
    with_gradient_descent,
)
from netkiln.training.fit import fit_network
from netkiln.training.recipes import fit_mlp_regressor, fit_standardized_regressor
from netkiln.training.shares import Schedule

_ROW_COLUMNS = {
    "row_id": "bigint",
    "features": "array<double>",
    "targets": "array<double>",
}


def fit_regressor(
    spark: SparkSession,
    rows_at: str,
    output_at: str,
    steps: int = 500,
    learning_rate: float = 0.01,
    start_at: str | None = None,
    network: str | None = None,
    **layout,
) -> DataFrame:
    """Fit a regressor to a table of ``row_id``, ``features`` and ``targets`` using full-batch gradient descent.

    Warm-starts from the model at ``start_at`` if given, otherwise initializes an ``mlp_regressor`` from ``layout``.
    Writes the model, its summary, the quarantined invalid rows and the predictions for valid rows to ``output_at``.
    Returns the predictions.
    """
    if start_at:
        initial_model = load_model(spark, start_at, network)
    else:
        initial_model = init_model(
            spark, presets.mlp_regressor(**layout), presets.REGRESSOR_SEED
        )
    model = Model(with_gradient_descent(initial_model.network, learning_rate))
    input_df = read_table(spark, rows_at)
    require_columns(input_df, _ROW_COLUMNS, rows_at)
    deduped_df = spread_distinct(input_df.select(*_ROW_COLUMNS), rows_at, "row_id")
    status_df = materialize(
        deduped_df.withColumn(
            "status", dense_status(*model.spec.input_shape, model.spec.n_outputs)
        )
    )
    quarantine(status_df.filter("status != 'ok'"), f"{output_at}/quarantine")
    valid_df = status_df.filter("status = 'ok'")

    model = fit_mlp_regressor(
        valid_df.withColumnRenamed("targets", "label"), model, steps
    )
    save_model(spark, model, f"{output_at}/model", overwrite=True)
    write_table(
        summarize_model(spark, model, network or "regressor"),
        f"{output_at}/summary",
        overwrite=True,
    )
    target = F.col("targets")[0] if model.spec.n_outputs == 1 else F.col("targets")
    predictions_df = predict_values(
        model, valid_df.select("row_id", target.alias("target"), "features")
    )
    return write_table(predictions_df, f"{output_at}/predictions", overwrite=True)


def train_tabular_regressor(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    is_test: Column,
    model_at: str,
    hidden_widths: Sequence[int] = (16,),
    learning_rate: float = 0.02,
    schedule: Schedule = Schedule(
        batch_size=32, frequency=250, seed=presets.SHUFFLE_SEED
    ),
    epochs: int = 2,
) -> DataFrame:
    """Fit a regressor to numeric columns of any scale and return its error metrics per split.

    Rows with null or non-finite values are dropped. The model is trained on the rows that do not match ``is_test``
    and saved to ``model_at``. It accepts raw, unstandardized features.
    """
    columns = {
        "split": F.when(is_test, "test").otherwise("train"),
        "features": F.array(*feature_cols).cast("array<double>"),
        "label": F.array(target_col).cast("array<double>"),
    }
    is_valid = all_finite(F.array(*feature_cols, target_col).cast("array<double>"))
    examples = materialize(df.filter(is_valid).withColumns(columns).select(*columns))
    spec = presets.mlp_regressor(
        len(feature_cols), hidden_widths, updater="adam", learning_rate=learning_rate
    )
    train_df = with_content_ids(examples.filter("split = 'train'").drop("split"))
    model = fit_standardized_regressor(train_df, spec, schedule, epochs=epochs)
    save_model(df.sparkSession, model, model_at, overwrite=True)
    return regression_errors(
        predict_values(model, examples.withColumn("target", F.col("label")[0])),
        ["split"],
    )


def sweep_learning_rates(
    train_df: DataFrame,
    test_df: DataFrame,
    models: Mapping[str, Model],
    learning_rates: Sequence[float],
    steps: int,
) -> DataFrame:
    """Grid-search initial models and learning rates, and flag the candidate with the lowest test loss.

    All candidates share the same passes over the data. Ties are broken by lower learning rate, then by order in
    ``models``. The result is empty if the train or test set is empty.
    """
    schema = "network string, learning_rate double, train_loss double, test_loss double, is_best boolean"
    train_batches, test_batches = (
        MaterializedBatches(df.select("features", "label"))
        for df in (train_df, test_df)
    )
    if not train_batches.count or not test_batches.count:
        return create_small_df(train_df.sparkSession, [], schema)
    candidates = [(name, rate) for rate in sorted(learning_rates) for name in models]
    untrained = [
        with_gradient_descent(models[name].network, rate) for name, rate in candidates
    ]
    trained = [
        result.network
        for result in run_gradient_descent(train_batches, untrained, steps)
    ]
    train_losses, test_losses = (
        [grad.loss for grad in compute_full_gradients(batches, trained)]
        for batches in (train_batches, test_batches)
    )
    best_index = int(np.argmin(np.nan_to_num(test_losses, nan=np.inf)))
    results = [
        (*candidates[i], train_losses[i], test_losses[i], i == best_index)
        for i in range(len(candidates))
    ]
    return create_small_df(train_df.sparkSession, results, schema)


def sweep_averaging_frequencies(
    examples: DataFrame,
    initial_model: Model,
    frequencies: Sequence[int],
    batch_size: int = 32,
) -> DataFrame:
    """Train for one epoch at each parameter-averaging frequency and return the round count and final loss.

    Runs that average less often get fewer rounds, so that all runs take the same number of sequential steps.
    """
    spark, examples, steps = (
        examples.sparkSession,
        materialize(examples),
        max(frequencies),
    )
    batches = MaterializedBatches(examples.select("features", "label"))
    results = []
    if batches.count:
        schedules = (
            Schedule(batch_size, frequency, rounds=steps // frequency)
            for frequency in frequencies
        )
        fits = run_concurrently(
            spark,
            *(
                partial(fit_network, examples, initial_model, schedule)
                for schedule in schedules
            ),
        )
        grads = compute_full_gradients(batches, [fit.model.network for fit in fits])
        results = [
            (frequency, len(fit.rounds), grad.loss)
            for frequency, fit, grad in zip(frequencies, fits, grads)
        ]
    return create_small_df(spark, results, "frequency int, rounds int, loss double")
