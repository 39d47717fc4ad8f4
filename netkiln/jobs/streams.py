"""Entry point for running streaming jobs on a landing directory."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from netkiln.jobs.images import load_image_classifier
from netkiln.runtime import session_settings
from netkiln.sources.models import load_text_classifier
from netkiln.sources.vocabularies import load_vocabulary
from netkiln.streaming import images, runs, texts
from netkiln.streaming.replay import ROCKSDB_STATE_CONF, read_landing_stream
from netkiln.streaming.sinks import StreamJob


class StreamSpec(NamedTuple):
    """A stream definition: the table defining its input schema, a job factory and an optional artifact loader."""

    table: str
    job: Callable[..., StreamJob]
    load: Callable[..., object] | None = None


def _load_stream_vocabulary(spark: SparkSession, words_at: str) -> DataFrame:
    return load_vocabulary(spark, words_at)


STREAMS = {
    "text-scoring": StreamSpec(
        "incoming_texts", texts.score_text_stream, load_text_classifier
    ),
    "token-counts": StreamSpec("corpus_lines", texts.count_token_stream),
    "unknown-words": StreamSpec(
        "incoming_texts", texts.watch_unknown_words, _load_stream_vocabulary
    ),
    "image-ingest": StreamSpec("idx_files", images.ingest_image_stream),
    "image-evaluation": StreamSpec(
        "digit_images", images.evaluate_image_stream, load_image_classifier
    ),
    "loss-windows": StreamSpec("step_losses", runs.chart_losses),
    "run-status": StreamSpec("step_losses", runs.track_run_status),
    "latest-weights": StreamSpec("weight_snapshots", runs.track_latest_weights),
}


def run_stream(
    spark: SparkSession,
    stream: str,
    landing_at: str,
    output_at: str,
    follow: bool = False,
    **locations: str,
) -> DataFrame:
    """Run a streaming job on the landing directory, resuming from its checkpoint, and return its current result.

    ``locations`` holds the model or vocabulary paths for jobs that need them.
    """
    table, build_job, loader = STREAMS[stream]
    stream_df = read_landing_stream(spark, landing_at, table)
    job = (
        build_job(stream_df, output_at, loader(spark, **locations))
        if loader
        else build_job(stream_df, output_at)
    )
    with session_settings(spark, ROCKSDB_STATE_CONF):
        if follow:
            job.follow()
        else:
            job.catch_up()
    return job.result()
