"""Classification and regression metrics.

Classification metrics all derive from a confusion matrix, so the scored rows are aggregated once and later
stages only process counts per pair of classes. ``group_by`` lists the columns that identify an evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netkiln.functions.arrays import all_finite, argmax

MACRO_LABEL = -1

# Probabilities are clipped to this minimum before taking the logarithm.
_MIN_PROBABILITY = 1e-10


def _is_correct() -> Column:
    return F.col("label") == F.col("prediction")


def with_predictions(df: DataFrame) -> DataFrame:
    """Replace ``outputs`` with ``prediction``, ``confidence`` and ``cross_entropy``.

    All three are null for an invalid row: one with non-finite outputs or an out-of-range label.
    """
    is_valid = (
        all_finite("outputs")
        & (F.col("label") >= 0)
        & (F.col("label") < F.size("outputs"))
    )
    derived = {
        "prediction": argmax("outputs"),
        "confidence": F.array_max("outputs"),
        "cross_entropy": -F.log(
            F.greatest(F.get("outputs", F.col("label")), F.lit(_MIN_PROBABILITY))
        ),
    }
    return df.withColumns(
        {name: F.when(is_valid, value) for name, value in derived.items()}
    ).drop("outputs")


def confusion_matrix(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count the ``examples`` for each observed pair of ``label`` and ``prediction``."""
    valid = scored.filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return valid.groupBy(*group_by, "label", "prediction").agg(
        F.count("*").alias("examples")
    )


def accuracy(matrix: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``examples``, ``correct`` and ``accuracy`` from a confusion matrix."""
    totals = matrix.groupBy(*group_by).agg(
        F.zeroifnull(F.sum("examples")).alias("examples"),
        F.zeroifnull(F.sum(F.when(_is_correct(), F.col("examples")))).alias("correct"),
    )
    return totals.withColumn("accuracy", F.try_divide("correct", "examples"))


def class_metrics(
    matrix: DataFrame, group_by: Sequence[str] = (), expected: DataFrame | None = None
) -> DataFrame:
    """Compute per-class counts, precision, recall and F1 from a confusion matrix. Division by zero gives null.

    ``expected`` lists combinations of ``group_by`` and ``label`` to include even if they have no examples.
    """
    examples = F.col("examples")
    zero = F.lit(0).cast("long")
    true_positives = F.when(_is_correct(), examples).otherwise(zero)
    stacked = F.stack(
        F.lit(2),
        "label",
        examples,
        zero,
        true_positives,
        "prediction",
        zero,
        examples,
        zero,
    )
    count_cols = ("support", "predicted", "correct")
    unpivoted = matrix.select(*group_by, stacked.alias("label", *count_cols))
    if expected is not None:
        unpivoted = unpivoted.unionByName(expected, allowMissingColumns=True)
    counts = unpivoted.groupBy(*group_by, "label").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
    return counts.withColumns(
        {
            "precision": F.try_divide("correct", "predicted"),
            "recall": F.try_divide("correct", "support"),
            "f1": F.try_divide(
                2 * F.col("correct"), F.col("support") + F.col("predicted")
            ),
        }
    )


def cross_join_classes(groups: DataFrame, num_classes: int) -> DataFrame:
    """Repeat each row once per zero-based ``label``, to build the ``expected`` input of ``class_metrics``."""
    return groups.withColumn(
        "label", F.explode(F.sequence(F.lit(0), F.lit(num_classes - 1)))
    )


def classification_report(matrix: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute support, precision, recall and F1 per class, plus a macro-average row labeled ``MACRO_LABEL``."""
    metrics = class_metrics(matrix, group_by).withColumn(
        "label", F.explode(F.array("label", F.lit(MACRO_LABEL)))
    )
    means = (F.avg(name).alias(name) for name in ("precision", "recall", "f1"))
    return metrics.groupBy(*group_by, "label").agg(
        F.sum("support").alias("support"), *means
    )


def epoch_accuracy(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute accuracy and mean cross-entropy from ``with_predictions``, counting invalid rows as ``skipped``."""
    num_correct = F.count_if(_is_correct())
    return scored.groupBy(*group_by).agg(
        F.count("prediction").alias("examples"),
        F.count_if(F.col("prediction").isNull()).alias("skipped"),
        num_correct.alias("correct"),
        F.try_divide(num_correct, F.count("prediction")).alias("accuracy"),
        F.avg("cross_entropy").alias("cross_entropy"),
    )


def split_accuracies(scored: DataFrame) -> DataFrame:
    """Compute ``train_accuracy`` and ``test_accuracy`` for each run and epoch that has valid rows."""
    correct = _is_correct().cast("double")
    aggs = (
        F.avg(F.when(F.col("split") == split, correct)).alias(f"{split}_accuracy")
        for split in ("train", "test")
    )
    return (
        scored.filter(F.col("prediction").isNotNull())
        .groupBy("run_id", "epoch")
        .agg(*aggs)
    )


def best_epoch(scored: DataFrame) -> DataFrame:
    """Return each run's earliest epoch with the highest test accuracy, plus its last epoch to show overfitting."""
    epochs = split_accuracies(scored).filter(F.col("test_accuracy").isNotNull())
    sort_key = F.struct("test_accuracy", -F.col("epoch").cast("long"))
    runs = epochs.groupBy("run_id").agg(
        F.max_by(F.struct("epoch", "test_accuracy", "train_accuracy"), sort_key).alias(
            "best"
        ),
        F.max("epoch").alias("last_epoch"),
        F.max_by("test_accuracy", "epoch").alias("last_accuracy"),
    )
    return runs.select("run_id", "best.*", "last_epoch", "last_accuracy")


def top_misclassifications(scored: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most confident misclassifications in each run's final epoch, ranked by ``place``.

    Deduplication runs after filtering, so it only shuffles misclassified rows. Spark also pushes the rank limit
    below the next shuffle, so even a very large run shuffles at most ``count`` rows per task and epoch.
    """
    valid = scored.filter(F.col("prediction").isNotNull())
    final_epochs = valid.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    by_confidence = Window.partitionBy("run_id", "epoch").orderBy(
        F.desc("confidence"), "example_id"
    )
    misclassified = valid.filter(~_is_correct()).dropDuplicates(
        ["run_id", "epoch", "example_id"]
    )
    ranked = misclassified.withColumn("place", F.row_number().over(by_confidence))
    top_errors = ranked.filter(F.col("place") <= count).join(
        final_epochs, ["run_id", "epoch"], "left_semi"
    )
    return top_errors.select(
        "run_id", "place", "epoch", "example_id", "label", "prediction", "confidence"
    )


def prediction_changes(scored: DataFrame) -> DataFrame:
    """Count the predictions that changed since the previous epoch, and those that became correct or incorrect.

    Each row is emitted for its own epoch and the next, so one aggregation both pairs the epochs and deduplicates.
    """
    exploded = scored.filter(F.col("prediction").isNotNull()).withColumn(
        "age", F.explode(F.lit([0, 1]))
    )
    columns = {"prediction": F.col("prediction"), "right": _is_correct()}
    pairs = exploded.groupBy(
        "run_id",
        "example_id",
        (F.col("epoch").cast("long") + F.col("age")).alias("epoch"),
    ).agg(
        F.max(F.when(F.col("age") == 0, F.col("split"))).alias("split"),
        *(
            F.max(F.when(F.col("age") == 0, column)).alias(name)
            for name, column in columns.items()
        ),
        *(
            F.max(F.when(F.col("age") == 1, column)).alias(f"{name}_before")
            for name, column in columns.items()
        ),
    )
    return (
        pairs.dropna(subset=["prediction", "prediction_before"])
        .groupBy("run_id", F.col("epoch").cast("int").alias("epoch"), "split")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(F.col("prediction") != F.col("prediction_before")).alias(
                "changed"
            ),
            F.count_if(F.col("right") & ~F.col("right_before")).alias("gained"),
            F.count_if(~F.col("right") & F.col("right_before")).alias("lost"),
        )
    )


def compare_predictions(
    scored: DataFrame, first_col: str, second_col: str, name: str = "examples"
) -> DataFrame:
    """For each label, count rows by which of two prediction columns is correct, and rows where they agree."""
    first_correct = F.col(first_col) == F.col("label")
    second_correct = F.col(second_col) == F.col("label")
    return scored.groupBy("label").agg(
        F.count("*").alias(name),
        F.count_if(first_correct & second_correct).alias("both_right"),
        F.count_if(first_correct & ~second_correct).alias(f"only_{first_col}"),
        F.count_if(~first_correct & second_correct).alias(f"only_{second_col}"),
        F.count_if(~first_correct & ~second_correct).alias("neither"),
        F.count_if(F.col(first_col) == F.col(second_col)).alias("agree"),
    )


def regression_errors(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics of ``prediction`` against ``target``. ``r2`` is null if all targets are equal."""
    error = F.col("prediction") - F.col("target")
    mse = F.avg(error * error)
    variance = F.var_pop("target")
    return scored.groupBy(*group_by).agg(
        F.count("*").alias("examples"),
        variance.alias("target_variance"),
        mse.alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            F.min("target") < F.max("target"), 1 - F.try_divide(mse, variance)
        ).alias("r2"),
    )
