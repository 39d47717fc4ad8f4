"""Schemas and readers for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.operators.joins import LookupTable
from netkiln.runtime import task_slots
from netkiln.sources import files

# Size thresholds per task slot. Below them, respectively, a scan has too few row groups to keep the cluster
# busy, and Spark coalesces a shuffle into too few partitions.
SMALL_SCAN_BYTES = 128 << 20
SMALL_SHUFFLE_BYTES = 4 << 20


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and key columns, with flags for exact duplicates (``repeats``) and kilobyte rows (``wide``)."""

    schema: str
    key: tuple[str, ...] = ()
    repeats: bool = False
    wide: bool = False


TABLES = {
    "corpus_lines": TableSpec(
        "line_id long, file_name string, line string", ("line_id",)
    ),
    "incoming_texts": TableSpec(
        "text_id long, channel string, sent_at timestamp, received_at timestamp, body string",
        ("text_id",),
        repeats=True,
    ),
    "documents": TableSpec("doc_id long, text string, lang string", ("doc_id",)),
    "saved_vocab": TableSpec(
        "token string, kind string, freq long, token_index int", ("kind", "token")
    ),
    "digit_images": TableSpec(
        "image_id long, pixels array<int>, label int, split string",
        ("image_id",),
        repeats=True,
        wide=True,
    ),
    "idx_files": TableSpec(
        "shard_id long, kind string, split string, file_name string, modified_at timestamp, payload binary",
        ("shard_id", "kind"),
    ),
    "dense_rows": TableSpec(
        "row_id long, set_id long, features array<double>, targets array<double>",
        ("row_id",),
        repeats=True,
    ),
    "embeddings": TableSpec(
        "vec_id long, embedding array<float>, label int", ("vec_id",)
    ),
    "lineitem": TableSpec(
        "l_orderkey long, l_quantity double, l_extendedprice double, l_discount double, l_tax double"
    ),
    "networks": TableSpec(
        "network string, input_shape array<int>, "
        "layers array<struct<kind string, n_out int, kernel int, stride int, activation string>>, "
        "updater string, learning_rate double, l2 double, steps_done int",
        ("network",),
    ),
    "network_weights": TableSpec(
        "network string, layer int, tensor string, slot string, shape array<int>, chunk int, vals array<double>",
        ("network", "layer", "tensor", "slot", "chunk"),
    ),
    "worker_params": TableSpec(
        "run_id long, round_no int, worker int, n_examples long, sent_at timestamp, "
        "layer int, tensor string, slot string, shape array<int>, chunk int, vals array<double>",
        ("run_id", "round_no", "worker", "layer", "tensor", "slot", "chunk"),
        repeats=True,
    ),
    "weight_snapshots": TableSpec(
        "run_id long, iteration int, taken_at timestamp, layer int, tensor string, chunk int, vals array<double>",
        ("run_id", "iteration", "layer", "tensor", "chunk"),
        repeats=True,
    ),
    "step_losses": TableSpec(
        "run_id long, epoch int, round_no int, step int, worker int, attempt int, "
        "n_examples long, loss double, logged_at timestamp",
        ("run_id", "round_no", "step", "worker", "attempt"),
        repeats=True,
    ),
    "step_timings": TableSpec(
        "run_id long, round_no int, step int, worker int, attempt int, host string, load_ms long, compute_ms long",
        ("run_id", "round_no", "step", "worker", "attempt"),
        repeats=True,
    ),
    "eval_outputs": TableSpec(
        "run_id long, epoch int, example_id long, split string, label int, outputs array<double>, scored_at timestamp",
        ("run_id", "epoch", "example_id"),
        repeats=True,
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without deduplicating."""
    return spark.read.schema(TABLES[name].schema).parquet(table_path(folder, name))


def deduplicate(rows: DataFrame, name: str) -> DataFrame:
    """Deduplicate rows by the table's key. Map-side aggregation keeps heavily duplicated rows from causing skew."""
    spec = TABLES[name]
    return rows.dropDuplicates(list(spec.key)) if spec.repeats else rows


def load_table(
    spark: SparkSession, folder: str, name: str, where: Column | None = None
) -> DataFrame:
    """Load a table for expensive per-row processing, deduplicated and partitioned across the cluster.

    ``where`` is applied at the scan because Spark cannot push the predicate below the deduplication by itself.
    """
    spec = TABLES[name]
    raw_df = scan_table(spark, folder, name)
    path = table_path(folder, name)
    filtered_df = raw_df if where is None else raw_df.filter(where)
    if spec.repeats and spec.wide:
        return spread_if_small(
            _deduplicate_by_key(filtered_df, raw_df, spec.key), path, *spec.key
        )
    return (spread_distinct if spec.repeats else spread_if_small)(
        filtered_df, path, *spec.key
    )


def _deduplicate_by_key(
    rows: DataFrame, raw_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per key. ``dropDuplicates`` sorts entire rows, so it is applied only to duplicated keys."""
    join_key = F.struct(*key).alias("_key")
    dup_keys = LookupTable(
        raw_df.groupBy(join_key).count().filter("count > 1").select("_key"), ["_key"]
    )
    unique_df, dup_df = (
        dup_keys.join(rows.select("*", join_key), "_key", how).drop("_key")
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(dup_df.dropDuplicates(list(key)))


def spread_if_small(rows: DataFrame, path: str, *key: str) -> DataFrame:
    """Repartition across all task slots if the input at ``path`` is small. Large inputs are not shuffled."""
    return _repartition_by_size(rows, path, key, SMALL_SCAN_BYTES)


def repartition_if_tiny(rows: DataFrame, path: str, *key: str) -> DataFrame:
    """Like ``spread_if_small``, but with a threshold of only a few megabytes per task slot."""
    return _repartition_by_size(rows, path, key, SMALL_SHUFFLE_BYTES)


def spread_distinct(rows: DataFrame, path: str, *key: str) -> DataFrame:
    """Deduplicate by key and repartition tiny inputs across all slots. Larger ones are shuffled only to deduplicate."""
    return repartition_if_tiny(rows.dropDuplicates(list(key)), path, *key)


def _repartition_by_size(
    rows: DataFrame, path: str, key: Sequence[str], bytes_per_slot: int
) -> DataFrame:
    num_slots = task_slots(rows.sparkSession)
    if files.total_bytes(rows.sparkSession, path) > num_slots * bytes_per_slot:
        return rows
    # Hash the key: a repartition on the key itself could be merged with an earlier shuffle and then coalesced.
    return (
        rows.repartition(num_slots, F.xxhash64(*key))
        if key
        else rows.repartition(num_slots)
    )
