"""Streaming jobs over training records for a live dashboard. No watermark is set, so late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from netkiln.operators.losses import loss_windows, run_status
from netkiln.operators.parameters import latest_weights
from netkiln.sources.tables import TABLES
from netkiln.streaming.repeats import deduplicate_by_key
from netkiln.streaming.sinks import StreamJob, upsert_aggregate


def chart_losses(
    steps: DataFrame,
    output_at: str,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamJob:
    """Upsert each run's loss and throughput per sliding window into ``loss_windows``."""
    deduped_df = deduplicate_by_key(steps, TABLES["step_losses"].key)
    return upsert_aggregate(
        loss_windows(deduped_df, length, slide),
        output_at,
        "loss_windows",
        ["run_id", "window_start"],
    )


def track_run_status(steps: DataFrame, output_at: str) -> StreamJob:
    """Upsert one status row per run into ``run_status``."""
    return upsert_aggregate(run_status(steps), output_at, "run_status", ["run_id"])


def track_latest_weights(snapshots: DataFrame, output_at: str) -> StreamJob:
    """Upsert the latest valid version of each weight chunk into ``latest_weights``."""
    return upsert_aggregate(
        latest_weights(snapshots),
        output_at,
        "latest_weights",
        ["run_id", "layer", "tensor", "chunk"],
    )
