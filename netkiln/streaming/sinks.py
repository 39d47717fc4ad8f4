"""Exactly-once sinks.

After a failure, Spark replays a micro-batch with the same batch ID. Each write is committed under that ID,
so a replay is idempotent and performs only the missing writes. A job's checkpoint and tables share one
directory, because batch IDs are only meaningful relative to their checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from netkiln.runtime import materialize, session_settings
from netkiln.sources.commits import KeyedTable, last_commit


@dataclass(frozen=True)
class StreamJob:
    """A stream writer that can be started with any trigger, and a function that reads its current result.

    ``settings`` holds the Spark SQL configuration to apply while the query runs.
    """

    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    settings: dict[str, str] = field(default_factory=dict)

    def catch_up(self) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self._run(self.writer.trigger(availableNow=True))

    def follow(self) -> None:
        """Process new data as it arrives until the query is stopped."""
        self._run(self.writer)

    def _run(self, writer: DataStreamWriter) -> None:
        with session_settings(writer._spark, self.settings):
            writer.start().awaitTermination()


def write_micro_batches(
    stream_df: DataFrame, output_at: str, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each micro-batch's new or updated rows and its commit tag."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators must run exactly once per batch, even when a replay has nothing left to write.
        write_batch(materialize(batch_df), f"batch.{batch_id}")

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_at}/checkpoint"
    )
    return writer.foreachBatch(process_batch)


def upsert_aggregate(
    aggregate_df: DataFrame, output_at: str, table_name: str, key_cols: Sequence[str]
) -> StreamJob:
    """Upsert the updated rows of a streaming aggregation into ``table_name``."""
    table = KeyedTable(aggregate_df.sparkSession, f"{output_at}/{table_name}", key_cols)
    return StreamJob(
        write_micro_batches(aggregate_df, output_at, table.upsert), table.read
    )


def upsert_running_totals(
    table: KeyedTable,
    increments_df: DataFrame,
    commit_tag: str,
    derived_cols: dict[str, Column],
) -> None:
    """Add increments (one row per key) to the stored totals, compute ``derived_cols`` and upsert the result."""
    key_cols = list(table.keys)
    totals_df = increments_df
    if last_commit(table.spark, table.location):
        existing_df = table.lookup(increments_df).select(*increments_df.columns)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in key_cols
        )
        totals_df = (
            increments_df.unionByName(existing_df).groupBy(*key_cols).agg(*sum_exprs)
        )
    table.upsert(totals_df.withColumns(derived_cols), commit_tag)
