"""Block-partitioned storage for an embedding table during training, with one file per block of rows.

In each round, workers request the rows for their tokens from the blocks and send back sums for those rows. Only the
requests, requested rows and sums are shuffled. Block files and worker shards are read directly by their tasks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.nn.arrow import matrix_from_binary
from netkiln.nn.model import (
    EMBEDDING_SCHEMA,
    EmbeddingTable,
    Model,
    TaskModel,
    TaskFunction,
    embedding_batch,
    embedding_state,
)
from netkiln.nn.network import Network
from netkiln.nn.spec import NetworkSpec
from netkiln.operators.vector_sums import VECTOR_SCHEMA
from netkiln.runtime import scratch_folder, ship_package, task_slots
from netkiln.sources import files

BLOCK_BYTES = 64 << 20

_ROW_GROUP_BYTES = 16 << 20

BatchIterator = Iterator[pa.RecordBatch]


def write_block(
    folder_uri: str, block_id: int, token_ids: np.ndarray, rows: np.ndarray
) -> None:
    """Write rows of shape [token, slot, width] as one Parquet file of an embedding table. Runs on an executor."""
    write_options = {
        "compression": "none",
        "use_dictionary": False,
        "write_statistics": False,
    }
    with files.create_in_task(folder_uri, f"{block_id}.parquet") as sink:
        table = pa.table(embedding_batch(token_ids, rows))
        pq.write_table(
            table, sink, math.ceil(_ROW_GROUP_BYTES / rows[0].nbytes), **write_options
        )


class EmbeddingBlocks:
    """Embedding blocks in a new scratch directory, partitioned by token ID modulo ``count`` to spread frequent tokens."""

    def __init__(
        self, spark: SparkSession, spec: NetworkSpec, count: int | None = None
    ):
        self.spec = spec
        self._row_bytes = spec.state_bytes(spec.embedding_width)
        self.count = count or max(
            task_slots(spark),
            math.ceil(spec.embedding_rows * self._row_bytes / BLOCK_BYTES),
        )
        self.count = min(self.count, spec.embedding_rows)
        self._folder = scratch_folder(spark, "embedding")
        self._uri = files.make_folder(spark, self._folder)

    @staticmethod
    def of(model: Model, count: int | None = None) -> EmbeddingBlocks:
        """Partition a model's embedding table into blocks. This is the only full shuffle of the table."""
        spec = model.spec
        embedding_df = model.embedding.rows
        blocks = EmbeddingBlocks(embedding_df.sparkSession, spec, count)

        def write_partition(block_id: int, batches: BatchIterator) -> BatchIterator:
            state = np.zeros(
                (
                    len(blocks.token_ids(block_id)),
                    len(spec.slots) * spec.embedding_width,
                ),
                spec.dtype,
            )
            for batch in batches:
                state[batch["key"].to_numpy() // blocks.count] = matrix_from_binary(
                    batch["state"], spec.dtype
                )
            blocks.write(block_id, state.reshape(len(state), len(spec.slots), -1))
            yield pa.record_batch({"rows": [len(state)]})

        keyed_df = embedding_df.select(
            F.col("token_id").alias("key"), embedding_state(spec).alias("state")
        )
        blocks.at_each_block(keyed_df, write_partition, "rows long").count()
        return blocks

    def token_ids(self, block_id: int) -> np.ndarray:
        return np.arange(block_id, self.spec.embedding_rows, self.count)

    def write(self, block_id: int, rows: np.ndarray) -> None:
        """Write a block's rows of shape [token, slot, width]. Runs on an executor."""
        write_block(self._uri, block_id, self.token_ids(block_id), rows)

    def read(self, block_id: int, with_updater: bool = True) -> np.ndarray:
        """Read a block's rows as an array of shape [token, slot, width]. Runs on an executor."""
        columns = (
            ["weights", "updater_state"]
            if with_updater and len(self.spec.slots) > 1
            else ["weights"]
        )
        with files.open_in_task(f"{self._uri}/{block_id}.parquet") as source:
            table = pq.ParquetFile(source).read(columns, use_threads=False)
        state = np.hstack(
            [
                matrix_from_binary(column.combine_chunks(), self.spec.dtype)
                for column in table.columns
            ]
        )
        return state.reshape(len(table), -1, self.spec.embedding_width)

    def table(self, spark: SparkSession) -> EmbeddingTable:
        return EmbeddingTable(
            spark.read.schema(EMBEDDING_SCHEMA).parquet(self._folder),
            self.spec.embedding_rows,
        )

    def drop(self, spark: SparkSession) -> None:
        """Delete the scratch directory that this object created."""
        filesystem, path = files.resolve(spark, self._folder)
        filesystem.delete(path, True)

    def at_each_block(
        self,
        keyed_df: DataFrame,
        block_fn: Callable[[int, BatchIterator], BatchIterator],
        schema: str,
    ) -> DataFrame:
        """Partition rows into blocks by ``key`` and run ``block_fn`` once per block, even if it receives no rows."""

        def process_partition(batches: BatchIterator) -> BatchIterator:
            first_batch = next(batches)
            data_batches = (
                batch.filter(batch["key"].is_valid())
                for batch in itertools.chain([first_batch], batches)
            )
            return block_fn(
                first_batch["block"][0].as_py(),
                (batch.drop_columns("block") for batch in data_batches if len(batch)),
            )

        ship_package(keyed_df.sparkSession)
        sentinel_df = keyed_df.sparkSession.range(self.count, numPartitions=1).toDF(
            "block"
        )
        routed_df = keyed_df.withColumn("block", F.col("key") % self.count).unionByName(
            sentinel_df, allowMissingColumns=True
        )
        return routed_df.repartitionById(
            self.count, F.col("block").cast("int")
        ).mapInArrow(process_partition, schema)

    def map_shares(
        self,
        shards_df: DataFrame,
        num_tasks: int,
        body_bc: Broadcast[Network],
        task_fn: TaskFunction,
    ) -> DataFrame:
        """Run ``task_fn``, which emits vectors, on each shard of a round with the embedding rows for its tokens."""
        spec, num_blocks = self.spec, self.count

        def build_requests(batches: BatchIterator) -> BatchIterator:
            for shard in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                token_ids = np.unique(shard["features"].flatten().flatten()).astype(
                    np.int64
                )
                by_block = pa.table(
                    {"key": token_ids % num_blocks, "token": token_ids}
                ).group_by("key", use_threads=False)
                for batch in by_block.aggregate([("token", "list")]).to_batches():
                    requests = shard.select(["worker", "file"]).take(
                        np.zeros(len(batch), int)
                    )
                    yield requests.append_column("key", batch["key"]).append_column(
                        "tokens", batch["token_list"]
                    )

        def lookup_rows(block_id: int, batches: BatchIterator) -> BatchIterator:
            rows = self.read(block_id)
            for request in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                yield request.append_column(
                    "rows",
                    [
                        rows[
                            request["tokens"].flatten().to_numpy() // num_blocks
                        ].tobytes()
                    ],
                )

        def train_partition(batches: BatchIterator) -> BatchIterator:
            responses = (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            )
            for worker, worker_responses in itertools.groupby(
                responses, lambda response: response["worker"][0].as_py()
            ):
                response_table = pa.Table.from_batches(worker_responses)
                token_ids = (
                    response_table["tokens"].combine_chunks().flatten().to_numpy()
                )
                rows = np.concatenate(
                    [
                        np.frombuffer(payload.as_buffer(), spec.dtype)
                        for payload in response_table["rows"]
                    ]
                )
                rows = rows.reshape(len(token_ids), len(spec.slots), -1)
                order = np.argsort(token_ids)
                with files.open_in_task(response_table["file"][0].as_py()) as source:
                    shard = pq.read_table(
                        source, filters=[("worker", "=", worker)], use_threads=False
                    )
                yield from task_fn(
                    TaskModel(body_bc.value, token_ids[order], rows[order]),
                    iter(shard.to_batches()),
                )

        request_schema = "worker int, file string, key long, tokens array<long>"
        requests_df = shards_df.drop("labels").mapInArrow(
            build_requests, request_schema
        )
        responses_df = self.at_each_block(
            requests_df, lookup_rows, f"{request_schema}, rows binary"
        )
        return (
            responses_df.repartitionById(num_tasks, "worker")
            .sortWithinPartitions("worker")
            .mapInArrow(train_partition, VECTOR_SCHEMA)
        )
