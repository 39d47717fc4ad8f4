"""Streaming jobs, each backfilled from a stored table in several increments with a restart in between."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from netkiln.jobs.images import load_image_classifier
from netkiln.plans import inputs
from netkiln.streaming import images, runs, texts
from netkiln.streaming.replay import replay_table


def stream_text_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify incoming texts, write each prediction exactly once, and maintain hourly counts per predicted label."""
    job = partial(
        texts.score_text_stream, classifier=inputs.review_classifier(spark, sf_dir)
    )
    return replay_table(spark, sf_dir, "incoming_texts", job)


def stream_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the corpus word counts as labeled lines arrive."""
    return replay_table(spark, sf_dir, "corpus_lines", texts.count_token_stream)


def stream_unknown_word_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the out-of-vocabulary rate of incoming words against the saved vocabulary to decide when to retrain."""
    job = partial(
        texts.watch_unknown_words,
        vocabulary=inputs.saved_vocabulary(spark, sf_dir, "word"),
    )
    return replay_table(spark, sf_dir, "incoming_texts", job)


def stream_image_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join image and label files as they arrive, write complete shards, and summarize each stored shard."""
    return replay_table(spark, sf_dir, "idx_files", images.ingest_image_stream)


def stream_image_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a running confusion matrix for the saved strided network as labeled images arrive."""
    job = partial(
        images.evaluate_image_stream,
        model=load_image_classifier(spark, sf_dir, "digits_strided"),
    )
    return replay_table(spark, sf_dir, "digit_images", job)


def stream_loss_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each run's mean loss and throughput over ten-minute sliding windows for a live loss chart."""
    return replay_table(spark, sf_dir, "step_losses", runs.chart_losses)


def stream_run_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest status row per training run for a dashboard overview."""
    return replay_table(spark, sf_dir, "step_losses", runs.track_run_status)


def stream_latest_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest valid weights for each run as snapshots arrive out of order."""
    return replay_table(spark, sf_dir, "weight_snapshots", runs.track_latest_weights)
