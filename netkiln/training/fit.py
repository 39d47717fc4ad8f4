"""The training loop: epochs of averaging rounds, with evaluation, learning rate decay, logging and resumption."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkiln.nn.model import Model, collect_embedding
from netkiln.operators.evaluation import (
    class_metrics,
    confusion_matrix,
    cross_join_classes,
)
from netkiln.operators.scoring import predict_classes
from netkiln.runtime import materialize, create_empty_df, union_all
from netkiln.training.averaging import RoundSummary, Trainer
from netkiln.training.descent import has_plateaued
from netkiln.training.lockstep import BarrierTrainer, supports_barrier_training
from netkiln.training.log import EVALUATION_SCHEMA, LogWriter, TrainingLog
from netkiln.training.shares import Schedule, WorkerShards


class EpochResult(NamedTuple):
    """Summary of a completed epoch, with the resulting model and its confusion matrix, if evaluated."""

    number: int
    rounds: int
    examples: int
    loss: float
    moved: float
    model: Model
    evaluation: DataFrame | None


@dataclass(frozen=True)
class FitResult:
    """A trained model, a summary of each round, and a confusion matrix for each evaluated epoch."""

    model: Model
    rounds: list[RoundSummary]
    evaluations: DataFrame
    epochs: int
    finished: bool


def _mean_epoch_loss(rounds: list[RoundSummary], epoch: int) -> float:
    summaries = [summary for summary in rounds if summary.epoch == epoch]
    return float(
        np.average(
            [summary.loss for summary in summaries],
            weights=[summary.examples for summary in summaries],
        )
    )


def _decay_on_plateau(model: Model, rounds: list[RoundSummary], factor: float) -> Model:
    epoch = rounds[-1].epoch
    plateaued = epoch > 0 and has_plateaued(
        _mean_epoch_loss(rounds, epoch), _mean_epoch_loss(rounds, epoch - 1)
    )
    return (
        model.with_learning_rate(model.spec.learning_rate * factor)
        if plateaued
        else model
    )


def _build_epoch_result(
    rounds: list[RoundSummary], model: Model, evaluation: DataFrame | None
) -> EpochResult:
    last = rounds[-1]
    sizes = [summary.examples for summary in rounds if summary.epoch == last.epoch]
    return EpochResult(
        last.epoch,
        len(sizes),
        sum(sizes),
        _mean_epoch_loss(rounds, last.epoch),
        last.moved,
        model,
        evaluation,
    )


def _evaluate(model: Model, examples: DataFrame, epoch: int) -> DataFrame:
    predictions_df = predict_classes(model, examples.select("features", "label"))
    confusion_df = materialize(
        confusion_matrix(predictions_df.withColumn("epoch", F.lit(epoch)), ["epoch"])
    )
    model.release()
    return confusion_df


def _resume_from_checkpoint(
    log: TrainingLog, model: Model, run_config: dict
) -> tuple[Model, list[RoundSummary]]:
    """Load the model and completed rounds from the latest checkpoint, or start a new run from ``model`` if none exists."""
    checkpoint = log.last_checkpoint()
    if not checkpoint:
        log.start()
        return model, []
    saved_model, progress = checkpoint
    if progress["setup"] != run_config:
        raise ValueError(
            f"the checkpoint at {log.location} was made with {progress['setup']}, not {run_config}"
        )
    rounds = [RoundSummary(*summary) for summary in progress["rounds"]]
    return saved_model if model.embedding else collect_embedding(saved_model), rounds


def _train_rounds(
    trainer: Trainer,
    epoch: int,
    round_indices: range,
    writer: LogWriter | None,
    progress: dict,
) -> list[RoundSummary]:
    """Train the rounds of an epoch that run in a single Spark job, and pass their reports to the log writer."""
    round_no = len(progress["rounds"])
    previous_model = trainer.model
    if isinstance(trainer, BarrierTrainer):
        segment_log = writer and writer.begin_stretch(
            range(round_no, round_no + len(round_indices)), progress
        )
        rounds, reports_df = trainer.train_stretch(epoch, round_indices, segment_log)
        if writer:
            writer.add_stretch(segment_log, reports_df)
        return rounds
    result = trainer.train_round(round_indices.start, writer and writer.watched_workers)
    if writer:
        writer.add(epoch, round_no, result.iterations, previous_model, trainer.model)
    return [RoundSummary(epoch, round_no, result.examples, result.loss, result.moved)]


def fit_network(
    examples: DataFrame,
    start: Model,
    schedule: Schedule,
    epochs: int = 1,
    *,
    evaluate_on: DataFrame | None = None,
    plateau_decay: float | None = None,
    log: TrainingLog | None = None,
    after_epoch: Callable[[EpochResult], bool | None] | None = None,
    stop_after: tuple[int, int] | None = None,
) -> FitResult:
    """Train a new or saved model by parameter averaging.

    Args:
        examples: rows with a unique ``id``, ``features`` matching the model's input, and a ``label``, which is a
            class index or, for a regressor, a list of targets.
        evaluate_on: labelled rows to classify after each epoch; materialize them if they are expensive to compute.
        plateau_decay: factor applied to the learning rate after an epoch whose loss plateaued.
        log: where to record iterations, evaluations and checkpoints, and to resume from.
        after_epoch: callback invoked after each epoch, before the next starts. Return true to stop training early.
        stop_after: the epoch and round index within it after which to stop, for a run that will be resumed later.
    """
    evaluations = [create_empty_df(examples.sparkSession, EVALUATION_SCHEMA)]
    use_barrier = supports_barrier_training(examples.sparkSession, start.spec)
    with WorkerShards(examples, schedule, use_barrier) as shards, (
        LogWriter(log) if log else nullcontext()
    ) as writer:
        run_config = {
            "examples": shards.n_examples,
            "weights": start.spec.n_weights,
            **asdict(schedule),
        }
        model, rounds = (
            _resume_from_checkpoint(log, start, run_config) if log else (start, [])
        )
        trainer = (BarrierTrainer if shards.in_stretches else Trainer)(
            shards, start, model
        )
        while len(rounds) < epochs * shards.rounds:
            epoch, first_idx = divmod(len(rounds), shards.rounds)
            round_indices = shards.stretch_from(first_idx)
            last_idx = next(
                (idx for idx in round_indices if (epoch, idx) == stop_after),
                round_indices[-1],
            )
            rounds += _train_rounds(
                trainer,
                epoch,
                range(first_idx, last_idx + 1),
                writer,
                {"setup": run_config, "rounds": rounds},
            )
            if writer and start.embedding:
                writer.wait()
            trainer.drop_replaced()

            is_epoch_end, should_stop, evaluation = (
                last_idx == shards.rounds - 1,
                (epoch, last_idx) == stop_after,
                None,
            )
            if is_epoch_end and evaluate_on is not None:
                evaluations.append(
                    evaluation := _evaluate(trainer.model, evaluate_on, epoch)
                )
            if is_epoch_end and plateau_decay:
                trainer.model = _decay_on_plateau(trainer.model, rounds, plateau_decay)
            if writer and (is_epoch_end or should_stop or writer.is_due):
                writer.write(
                    evaluation,
                    trainer.model,
                    {"setup": run_config, "rounds": rounds.copy()},
                )
            if (
                is_epoch_end
                and after_epoch
                and after_epoch(_build_epoch_result(rounds, trainer.model, evaluation))
            ):
                epochs = epoch + 1
            if should_stop:
                break
    trainer.finish()
    finished = len(rounds) >= epochs * shards.rounds
    return FitResult(
        trainer.model,
        rounds,
        log.evaluations() if log else union_all(evaluations),
        epochs,
        finished,
    )


def compute_epoch_metrics(fit_result: FitResult) -> DataFrame:
    """Compute support, precision, recall and F1 for each class after each epoch."""
    epochs_df = fit_result.evaluations.sparkSession.range(fit_result.epochs).select(
        F.col("id").cast("int").alias("epoch")
    )
    return class_metrics(
        fit_result.evaluations,
        ["epoch"],
        cross_join_classes(epochs_df, fit_result.model.spec.n_outputs),
    )
