"""Per-iteration metrics reported by workers. The schema matches the loss tables that ``operators.losses`` reads."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkiln.nn.network import Network
from netkiln.operators.vector_sums import message_batch

ITERATIONS, AVERAGES = "iterations", "averages"

STATISTICS_SCHEMA = (
    "layer int, measure string, tensor string, n_values long, mean double, stddev double, mean_abs double, "
    "low double, high double, counts array<long>"
)
ITERATION_SCHEMA = (
    "step int, worker int, n_examples long, loss double, seconds double, logged_at timestamp, "
    f"stats array<struct<{STATISTICS_SCHEMA}>>"
)

# Upper bound on the serialized size of a report without statistics, and of each statistics entry.
REPORT_BYTES = 512

_HISTOGRAM_BINS = 20


def _summarize_tensor(
    layer: int, measure: str, tensor_name: str, values: np.ndarray
) -> dict:
    values = values[np.isfinite(values)]
    summary = {
        "layer": layer,
        "measure": measure,
        "tensor": tensor_name,
        "n_values": values.size,
    }
    if values.size:
        low = float(values.min())
        high = float(values.max())
        bins = np.minimum(
            (values - low) / ((high - low) or 1) * _HISTOGRAM_BINS, _HISTOGRAM_BINS - 1
        ).astype(np.intp)
        summary |= {
            "mean": float(values.mean()),
            "stddev": float(values.std()),
            "low": low,
            "high": high,
        }
        summary |= {
            "mean_abs": float(np.abs(values).mean()),
            "counts": np.bincount(bins, minlength=_HISTOGRAM_BINS).tolist(),
        }
    return summary


def compute_weight_statistics(
    network: Network, previous_weights: np.ndarray
) -> Iterator[dict]:
    """Yield summary statistics and histograms for each tensor's weights and their change from ``previous_weights``."""
    for tensor in network.spec.tensors:
        weights = network.weights[tensor.span]
        yield _summarize_tensor(tensor.layer, "weights", tensor.name, weights)
        yield _summarize_tensor(
            tensor.layer,
            "updates",
            tensor.name,
            weights - previous_weights[tensor.span],
        )


def compute_step_statistics(
    network: Network, previous_weights: np.ndarray, activations: list[np.ndarray]
) -> Iterator[dict]:
    """Yield a step's ``compute_weight_statistics`` entries, then the same statistics for each layer's activations."""
    yield from compute_weight_statistics(network, previous_weights)
    for layer, output in enumerate(activations):
        yield _summarize_tensor(layer, "activations", "output", output)


def emit_reports(reports: list[dict], part: str = ITERATIONS) -> pa.RecordBatch:
    """Serialize reports as JSON in a record batch that a task can emit alongside its vectors."""
    encoded = pa.array([json.dumps(report).encode() for report in reports], pa.binary())
    return message_batch(part, np.arange(len(reports)), encoded)


def parse_reports(
    messages_df: DataFrame, part: str = ITERATIONS, schema: str = ITERATION_SCHEMA
) -> DataFrame:
    reports_df = messages_df.filter(F.col("part") == part)
    return reports_df.select(
        F.inline(F.array(F.from_json(F.col("vals").cast("string"), schema)))
    )
