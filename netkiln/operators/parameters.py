"""Averaging and statistics for model weights stored as one row per chunk, with the values in a ``vals`` array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from netkiln.functions.arrays import all_finite, is_finite
from netkiln.operators.joins import lookup_join
from netkiln.operators.numbering import with_lookback
from netkiln.runtime import materialize

_ROUND_CHUNK_KEYS = ("run_id", "round_no", "layer", "tensor", "slot", "chunk")
_SNAPSHOT_TENSOR_KEYS = ("run_id", "iteration", "layer", "tensor")


def _filter_valid_chunks(params: DataFrame) -> DataFrame:
    return params.filter((F.col("n_examples") > 0) & all_finite("vals"))


def explode_finite_values(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``vals`` into one row per finite element, with the key columns and ``value``."""
    return chunks.select(*keys, F.explode("vals").alias("value")).filter(
        is_finite("value")
    )


def average_parameters(
    params: DataFrame, keys: Sequence[str] = _ROUND_CHUNK_KEYS
) -> DataFrame:
    """Average the workers' chunks element-wise, both unweighted and weighted by ``n_examples``.

    Chunks with no examples or with non-finite values are ignored. Each position is averaged over the workers
    that have a value there. The sums use partial aggregation, so this scales to any number of workers per chunk.
    """
    elements = _filter_valid_chunks(params).select(
        *keys, "n_examples", F.posexplode("vals").alias("position", "value")
    )
    weighted_mean = F.sum(F.col("value") * F.col("n_examples")) / F.sum("n_examples")
    per_position = elements.groupBy(*keys, "position").agg(
        F.count("*").alias("workers"),
        F.sum("n_examples").alias("examples"),
        F.avg("value").alias("mean"),
        # Skip weighting for a single worker: multiplying and dividing by the count would add rounding error.
        F.when(F.count("*") == 1, F.avg("value"))
        .otherwise(weighted_mean)
        .alias("weighted"),
    )
    sorted_means = F.sort_array(
        F.collect_list(F.struct("position", "mean", "weighted"))
    )
    return per_position.groupBy(*keys).agg(
        F.max("workers").alias("workers"),
        F.max("examples").alias("examples"),
        sorted_means["mean"].alias("mean_vals"),
        sorted_means["weighted"].alias("weighted_vals"),
    )


def worker_drift(params: DataFrame) -> DataFrame:
    """Compute the L2 distance and maximum absolute difference of each worker's weights from the round's unweighted mean."""
    weights = params.filter(F.col("slot") == "value")
    means = average_parameters(weights).select(*_ROUND_CHUNK_KEYS, "mean_vals")
    joined = lookup_join(
        _filter_valid_chunks(weights), means, _ROUND_CHUNK_KEYS, spread_by="worker"
    )
    elements = joined.select(
        "run_id", "round_no", "worker", F.inline(F.arrays_zip("vals", "mean_vals"))
    )
    diff = F.abs(F.col("vals") - F.col("mean_vals"))
    return elements.groupBy("run_id", "round_no", "worker").agg(
        F.count("vals").alias("n_values"),
        F.sqrt(F.sum(diff * diff)).alias("distance"),
        F.max(diff).alias("max_gap"),
    )


def parameter_stats(
    snapshots: DataFrame, keys: Sequence[str] = _SNAPSHOT_TENSOR_KEYS
) -> DataFrame:
    """Compute summary statistics of each tensor's finite values, and count its null or non-finite values."""
    elements = snapshots.select(
        *keys, F.posexplode_outer("vals").alias("position", "element")
    )
    value = F.when(is_finite("element"), F.col("element"))
    return elements.groupBy(*keys).agg(
        F.count(value).alias("n_values"),
        (F.count("position") - F.count(value)).alias("n_bad"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("stddev"),
        F.avg(F.abs(value)).alias("mean_abs"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def parameter_histograms(
    snapshots: DataFrame, bins: int = 20, keys: Sequence[str] = _SNAPSHOT_TENSOR_KEYS
) -> DataFrame:
    """Compute histogram ``counts`` of each tensor's finite values, in equal-width bins from ``low`` to ``high``."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    ranges = (
        explode_finite_values(snapshots, keys)
        .groupBy(*keys)
        .agg(F.min(value).alias("low"), F.max(value).alias("high"))
    )
    values = explode_finite_values(
        lookup_join(snapshots, ranges, keys, spread_by="chunk"), ranges.columns
    )
    bin_index = F.when(
        low < high,
        F.least(F.floor(bins * (value - low) / (high - low)), F.lit(bins - 1)),
    ).otherwise(0)
    counts = F.array(*(F.count_if(F.col("bin") == index) for index in range(bins)))
    return (
        values.withColumn("bin", bin_index)
        .groupBy(*ranges.columns)
        .agg(counts.alias("counts"))
    )


def update_stats(snapshots: DataFrame) -> DataFrame:
    """Compute statistics of each tensor's change since its previous snapshot, including the update-to-weight ratio."""
    tensor_keys = ["run_id", "layer", "tensor"]
    snapshots = materialize(snapshots.select(*_SNAPSHOT_TENSOR_KEYS, "chunk", "vals"))

    def lag_iteration(window: WindowSpec) -> dict[str, Column]:
        return {"previous_iteration": F.lag("iteration").over(window)}

    iterations = with_lookback(
        snapshots.select(*_SNAPSHOT_TENSOR_KEYS).distinct(),
        tensor_keys,
        ["iteration"],
        1,
        lag_iteration,
    )
    current = lookup_join(
        snapshots, iterations, _SNAPSHOT_TENSOR_KEYS, spread_by="chunk"
    )
    previous = snapshots.selectExpr(
        *tensor_keys, "chunk", "iteration AS previous_iteration", "vals AS old"
    )
    joined = current.withColumnRenamed("vals", "new").join(
        previous, [*tensor_keys, "previous_iteration", "chunk"]
    )
    keys = [*_SNAPSHOT_TENSOR_KEYS, "previous_iteration"]
    elements = joined.select(*keys, F.inline(F.arrays_zip("old", "new"))).filter(
        is_finite("old") & is_finite("new")
    )
    update = F.col("new") - F.col("old")
    return elements.groupBy(*keys).agg(
        F.count("*").alias("n_updates"),
        F.avg(F.abs(update)).alias("mean_abs_update"),
        F.stddev_pop(update).alias("stddev_update"),
        F.try_divide(F.avg(F.abs(update)), F.avg(F.abs("new"))).alias("update_ratio"),
    )


def latest_weights(snapshots: DataFrame) -> DataFrame:
    """Return the latest all-finite version of each chunk. Tolerates duplicate and late rows, as streaming requires."""
    chunk_keys = ["run_id", "layer", "tensor", "chunk"]
    latest = F.max_by(F.struct("iteration", "taken_at", "vals"), "iteration").alias(
        "newest"
    )
    return (
        snapshots.filter(all_finite("vals"))
        .groupBy(*chunk_keys)
        .agg(latest)
        .select(*chunk_keys, "newest.*")
    )


def tensor_checksums(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each tensor's size and checksum (sum of value times 1-based position) to detect lost or moved values."""
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    elements = chunks.select(
        *keys, "chunk", F.posexplode("vals").alias("position", "value")
    )
    per_chunk = elements.groupBy(*keys, "chunk").agg(
        F.count("*").alias("size"),
        F.sum("value").alias("total"),
        F.sum(F.col("value") * (F.col("position") + 1)).alias("moment"),
    )
    with_offsets = per_chunk.withColumn(
        "offset", F.zeroifnull(F.sum("size").over(preceding_chunks))
    )
    return with_offsets.groupBy(*keys).agg(
        F.sum("size").alias("n_values"),
        F.sum(F.col("moment") + F.col("offset") * F.col("total")).alias("checksum"),
    )


def model_summary(networks: DataFrame, weights: DataFrame) -> DataFrame:
    """List each network's layers with their output shapes and parameter counts, excluding optimizer state."""
    param_counts = weights.filter("slot = 'value'").select(
        "network", "layer", F.size("vals").alias("n_values")
    )
    return layer_summary(networks, param_counts)


def layer_summary(networks: DataFrame, param_counts: DataFrame) -> DataFrame:
    """Build the ``model_summary`` output from rows of ``network``, ``layer`` and ``n_values``."""

    def infer_output_shape(input_shape: Column, layer: Column) -> Column:
        dims = (
            F.floor((F.get(input_shape, axis) - layer.kernel) / layer.stride).cast(
                "int"
            )
            + 1
            for axis in (1, 2)
        )
        channels = F.when(layer.kind == "conv", layer.n_out).otherwise(
            F.get(input_shape, 0)
        )
        return F.when(
            layer.kind.isin("conv", "pool"), F.array(channels, *dims)
        ).otherwise(F.array(layer.n_out))

    layers = networks.select("*", F.posexplode("layers").alias("layer", "spec")).select(
        "network",
        "layer",
        "spec.kind",
        "spec.activation",
        F.aggregate(
            F.slice("layers", 1, F.col("layer") + 1), "input_shape", infer_output_shape
        ).alias("output_shape"),
    )
    layer_sizes = param_counts.groupBy("network", "layer").agg(
        F.sum("n_values").alias("n_params")
    )
    summary = layers.join(layer_sizes, ["network", "layer"], "left").fillna(
        {"n_params": 0}
    )
    return summary.withColumn(
        "total_params", F.sum("n_params").over(Window.partitionBy("network"))
    )
