"""Read landing directories as streams and backfill streaming jobs from stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.runtime import scratch_folder, session_settings, task_slots
from netkiln.sources import files
from netkiln.sources.tables import TABLES, scan_table, table_path
from netkiln.streaming.sinks import StreamJob

_BYTES_PER_TASK = 256 << 20
_INPUT_BYTES_PER_STATE_PARTITION = 4 << 30

# Above this input size, state is stored on disk in RocksDB instead of on the executor heap.
HEAP_STATE_INPUT_BYTES = 256 << 20
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table_name: str
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(TABLES[table_name].schema)
    return reader.option(
        "maxBytesPerTrigger", task_slots(spark) * _BYTES_PER_TASK
    ).parquet(landing_dir)


def _get_state_store_conf(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Choose the state store provider and partition count by input size. Both are fixed for a checkpoint's lifetime."""
    num_partitions = max(
        task_slots(spark), input_bytes // _INPUT_BYTES_PER_STATE_PARTITION
    )
    provider_conf = ROCKSDB_STATE_CONF if input_bytes > HEAP_STATE_INPUT_BYTES else {}
    return provider_conf | {"spark.sql.shuffle.partitions": str(num_partitions)}


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    build_job: Callable[[DataFrame, str], StreamJob],
    num_increments: int = 3,
) -> DataFrame:
    """Replay every row of a table through a streaming job and return the job's final result.

    Rows are split into increments by hash, so they arrive in no particular order. For each increment, the job
    resumes from its checkpoint and stops once it has caught up, as it would under a scheduler.
    """
    work_dir = scratch_folder(spark, f"replay-{table_name}")
    source_df = scan_table(spark, data_dir, table_name)
    landing_dir = f"{work_dir}/landing"
    increment_col = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(num_increments)
    )
    files.make_folder(spark, landing_dir)
    job = build_job(
        read_landing_stream(spark, landing_dir, table_name), f"{work_dir}/output"
    )
    with session_settings(
        spark,
        _get_state_store_conf(
            spark, files.total_bytes(spark, table_path(data_dir, table_name))
        ),
    ):
        for increment_id in range(num_increments):
            source_df.filter(increment_col == increment_id).write.mode(
                "append"
            ).parquet(landing_dir)
            job.catch_up()
    return job.result()
