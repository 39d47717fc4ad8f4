"""Queries that analyze training run logs: evaluation outputs, losses, worker parameters and weight snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netkiln.operators import evaluation, losses, parameters, sketches, timings
from netkiln.sources.tables import scan_table, deduplicate

_EVALUATION_KEYS = ("run_id", "epoch", "split")


def _load_deduplicated(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return deduplicate(scan_table(spark, sf_dir, table_name), table_name)


def _scored_with_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.with_predictions(scan_table(spark, sf_dir, "eval_outputs"))


def _scored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the outputs before deduplicating, to avoid shuffling the output arrays."""
    return deduplicate(_scored_with_duplicates(spark, sf_dir), "eval_outputs")


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count examples by true and predicted class for each run, epoch and split."""
    return evaluation.confusion_matrix(_scored(spark, sf_dir), _EVALUATION_KEYS)


def epoch_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-epoch accuracy and cross-entropy on training and held-out examples."""
    return evaluation.epoch_accuracy(_scored(spark, sf_dir), _EVALUATION_KEYS)


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class support, precision, recall and F1, with macro averages, for each run, epoch and split."""
    return evaluation.classification_report(
        confusion_matrix(spark, sf_dir), _EVALUATION_KEYS
    )


def best_epoch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's best epoch by held-out accuracy, alongside its last epoch to reveal overfitting."""
    return evaluation.best_epoch(_scored(spark, sf_dir))


def worst_mistakes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-confidence misclassifications in each run's final epoch, for error analysis."""
    return evaluation.top_misclassifications(
        _scored_with_duplicates(spark, sf_dir), count=10
    )


def prediction_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count predictions that become correct or incorrect in each epoch, to check convergence."""
    return evaluation.prediction_changes(_scored_with_duplicates(spark, sf_dir))


def loss_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a smoothed loss curve per run, counting replayed steps once."""
    return losses.loss_history(scan_table(spark, sf_dir, "step_losses"))


def learning_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return training loss, training accuracy and held-out accuracy for each run and epoch."""
    return losses.learning_curves(
        scan_table(spark, sf_dir, "step_losses"), _scored(spark, sf_dir)
    )


def diverged_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs with a non-finite loss, and the last valid weight snapshot to restore each from."""
    return losses.diverged_runs(
        scan_table(spark, sf_dir, "step_losses"),
        scan_table(spark, sf_dir, "weight_snapshots"),
    )


def worker_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute examples per second for each run and worker, to identify stragglers."""
    return losses.worker_throughput(_load_deduplicated(spark, sf_dir, "step_losses"))


def averaging_wait_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each round into load, compute, straggler wait and replay time."""
    return timings.round_timing_breakdown(
        _load_deduplicated(spark, sf_dir, "step_timings")
    )


def parameter_averaging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average the workers' weights and updater state per round, both unweighted and weighted by example count."""
    return parameters.average_parameters(
        _load_deduplicated(spark, sf_dir, "worker_params")
    )


def worker_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each worker's distance from the round average, to check whether averaging is frequent enough."""
    return parameters.worker_drift(_load_deduplicated(spark, sf_dir, "worker_params"))


def parameter_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for each weight tensor and snapshot, for use in training dashboards."""
    return parameters.parameter_stats(
        _load_deduplicated(spark, sf_dir, "weight_snapshots")
    )


def update_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each tensor's change between snapshots, and the update-to-weight ratio for learning rate tuning."""
    return parameters.update_stats(
        _load_deduplicated(spark, sf_dir, "weight_snapshots")
    )


def parameter_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 20-bin histogram for each weight tensor and snapshot."""
    return parameters.parameter_histograms(
        _load_deduplicated(spark, sf_dir, "weight_snapshots"), bins=20
    )


def approx_weight_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of each layer's weights over a whole run, to set chart ranges and spot outliers."""
    group_cols = ["run_id", "layer"]
    values = parameters.explode_finite_values(
        _load_deduplicated(spark, sf_dir, "weight_snapshots"), group_cols
    )
    weights = values.withColumnRenamed("value", "weight")
    return sketches.percentile_estimates(
        weights, group_cols, "weight", (1, 25, 50, 75, 99), count="n_values"
    )
