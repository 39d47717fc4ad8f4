"""Distributed representation of a network on Spark.

Layer sizes are chosen by the user, so those weights are broadcast. An embedding has one row per word and grows
with the corpus: it is broadcast with the network while it is small, and is otherwise stored in a DataFrame from
which each task receives only the rows that its texts reference.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netkiln.nn.arrow import binary_from_matrix, matrix_from_binary, reindex_tokens
from netkiln.nn.network import Network
from netkiln.nn.spec import NetworkSpec
from netkiln.runtime import materialize, create_empty_df, ship_package, task_slots

# Size limits, including updater state, for a broadcast embedding, for the rest of the network, and for the
# embedding rows that one task needs in the worst case (no repeated tokens).
EMBEDDING_BROADCAST_BYTES = 32 << 20
NETWORK_BROADCAST_BYTES = 1 << 30
GROUP_EMBEDDING_BYTES = 1 << 30

EMBEDDING_SCHEMA = "token_id long, weights binary, updater_state binary"

_ROWS_PER_RNG_BLOCK = 256
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class EmbeddingTable:
    """A distributed embedding with one ``EMBEDDING_SCHEMA`` row for each token id in 0 .. size - 1."""

    rows: DataFrame
    size: int


@dataclass(frozen=True)
class Model:
    """A network and an optional embedding table. If the table is set, the network has no embedding rows."""

    network: Network
    embedding: EmbeddingTable | None = None

    @property
    def spec(self) -> NetworkSpec:
        return (
            replace(self.network.spec, embedding_rows=self.embedding.size)
            if self.embedding
            else self.network.spec
        )

    def with_learning_rate(self, learning_rate: float) -> Model:
        spec = replace(self.network.spec, learning_rate=learning_rate)
        return replace(self, network=replace(self.network, spec=spec))

    @cached_property
    def shared_weights(self) -> Broadcast[Network]:
        """Broadcast the network without updater state. The broadcast is cached for reuse across calls."""
        return broadcast_network(
            SparkSession.active(), self.network.with_settings(updater="sgd")
        )

    def release(self) -> None:
        """Destroy the broadcast weights. Unevaluated DataFrames that depend on them must be recreated."""
        if broadcast := vars(self).pop("shared_weights", None):
            broadcast.destroy()


@dataclass(frozen=True)
class TaskModel:
    """A task-local model: all non-embedding layers, plus the embedding rows for the sorted ``token_ids``."""

    body: Network
    token_ids: np.ndarray
    rows: np.ndarray

    def locate(self, token_ids: np.ndarray) -> np.ndarray:
        if not np.isin(token_ids, self.token_ids, assume_unique=True).all():
            raise ValueError("a token id lies outside the network's embedding")
        return np.searchsorted(self.token_ids, token_ids)


TaskFunction = Callable[[TaskModel, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def require_broadcastable(spec: NetworkSpec) -> None:
    if spec.state_bytes(spec.n_weights) > NETWORK_BROADCAST_BYTES:
        raise ValueError(
            f"a network of {spec.n_weights} weights is too large to send to every task"
        )


def has_small_embedding(spec: NetworkSpec) -> bool:
    return (
        spec.state_bytes(spec.embedding_rows * spec.embedding_width)
        <= EMBEDDING_BROADCAST_BYTES
    )


def embedding_batch(token_ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """Convert rows of shape [token, slot, width] to a record batch matching ``EMBEDDING_SCHEMA``."""
    weights = binary_from_matrix(rows[:, 0])
    updater_state = binary_from_matrix(rows[:, 1:].reshape(len(rows), -1))
    return pa.record_batch(
        {"token_id": token_ids, "weights": weights, "updater_state": updater_state}
    )


def _embedding_rows(
    table: pa.Table, spec: NetworkSpec
) -> tuple[np.ndarray, np.ndarray]:
    if not table.num_rows:
        return np.empty(0, np.int64), np.empty(
            (0, len(spec.slots), spec.embedding_width), spec.dtype
        )
    token_ids = table["token_id"].to_numpy()
    order = np.argsort(token_ids)
    state = matrix_from_binary(table["state"].combine_chunks(), spec.dtype)[order]
    return token_ids[order], state.reshape(len(order), -1, spec.embedding_width)


def embedding_state(spec: NetworkSpec) -> Column:
    """Return an embedding row's weights, concatenated with its updater state if ``spec`` uses any."""
    return (
        F.concat("weights", "updater_state")
        if len(spec.slots) > 1
        else F.col("weights")
    )


def distribute_embedding(spark: SparkSession, model: Model) -> Model:
    """Return the model with its embedding stored in a DataFrame."""
    if model.embedding:
        return model
    body, rows = model.network.split_embedding()
    table = pa.table(embedding_batch(np.arange(len(rows)), rows)) if len(rows) else None
    embedding_df = (
        spark.createDataFrame(table, EMBEDDING_SCHEMA)
        if table
        else create_empty_df(spark, EMBEDDING_SCHEMA)
    )
    return Model(body, EmbeddingTable(embedding_df, len(rows)))


def collect_embedding(model: Model) -> Model:
    """Collect the embedding to the driver, reversing ``distribute_embedding``. The model must be broadcastable."""
    if not model.embedding:
        return model
    require_broadcastable(model.spec)
    table = model.embedding.rows.select(
        "token_id", embedding_state(model.spec).alias("state")
    ).toArrow()
    return Model(model.network.with_embedding(_embedding_rows(table, model.spec)[1]))


def _init_embedding_rows(
    spec: NetworkSpec, token_ids: np.ndarray, seed: int
) -> np.ndarray:
    """Xavier-initialize rows for consecutive ids, deterministically by id and seed regardless of partitioning."""
    width = spec.embedding_width
    first_block = token_ids[0] // _ROWS_PER_RNG_BLOCK
    std = math.sqrt(2 / (spec.embedding_rows + width))
    blocks = range(first_block, token_ids[-1] // _ROWS_PER_RNG_BLOCK + 1)
    samples = [
        np.random.default_rng([seed, 1, block]).normal(
            0, std, (_ROWS_PER_RNG_BLOCK, width)
        )
        for block in blocks
    ]
    rows = np.zeros((len(token_ids), len(spec.slots), width), spec.dtype)
    rows[:, 0] = np.vstack(samples)[token_ids - first_block * _ROWS_PER_RNG_BLOCK]
    return rows


def grow_embedding(spark: SparkSession, model: Model, size: int, seed: int) -> Model:
    """Extend the embedding to ``size`` with random rows, moving it to a DataFrame if too large to broadcast."""
    old_size = model.spec.embedding_rows
    spec = replace(model.spec, embedding_rows=size)
    if size <= old_size:
        return model
    if not model.embedding and has_small_embedding(spec):
        body, rows = model.network.split_embedding()
        return Model(
            body.with_embedding(
                np.concatenate(
                    [rows, _init_embedding_rows(spec, np.arange(old_size, size), seed)]
                )
            )
        )

    def init_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = batch["id"].to_numpy()
            yield embedding_batch(
                token_ids, _init_embedding_rows(spec, token_ids, seed)
            )

    ship_package(spark)
    n_partitions = max(
        task_slots(spark),
        spec.state_bytes(size * spec.embedding_width) // GROUP_EMBEDDING_BYTES,
    )
    new_rows_df = spark.range(old_size, size, numPartitions=n_partitions).mapInArrow(
        init_partition, EMBEDDING_SCHEMA
    )
    model = distribute_embedding(spark, model)
    return Model(
        model.network,
        EmbeddingTable(model.embedding.rows.unionByName(new_rows_df), size),
    )


def derive_embedding_rows(model: Model, features_df: DataFrame, size: int) -> Model:
    """Extend the embedding to ``size``, setting each new ``token_id`` to the mean of its ``features`` embeddings."""
    spec = model.spec

    def average_embeddings(
        task_model: TaskModel, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            token_ids, indices = reindex_tokens(batch["features"])
            vectors = task_model.rows[task_model.locate(token_ids), 0][
                indices.flatten().to_numpy()
            ]
            rows = np.zeros(
                (len(batch), len(spec.slots), spec.embedding_width), spec.dtype
            )
            rows[:, 0] = (
                np.add.reduceat(vectors, indices.offsets[:-1])
                / indices.value_lengths().to_numpy()[:, None]
            )
            yield embedding_batch(batch["token_id"].to_numpy().astype(np.int64), rows)

    new_rows_df = map_with_model(
        model,
        features_df.select("token_id", "features"),
        "features",
        average_embeddings,
        EMBEDDING_SCHEMA,
    )
    model = distribute_embedding(features_df.sparkSession, model)
    return Model(
        model.network,
        EmbeddingTable(model.embedding.rows.unionByName(new_rows_df), size),
    )


def grow_outputs(model: Model, n_outputs: int) -> Model:
    """Widen the output layer for additional classes, preserving existing weights and initializing new ones to 0."""
    old = model.network
    *hidden_layers, output_layer = old.spec.layers
    new = Network.zeros(
        replace(
            old.spec, layers=(*hidden_layers, replace(output_layer, n_out=n_outputs))
        )
    )
    for old_tensor, new_tensor in zip(old.spec.tensors, new.spec.tensors):
        for old_slot, new_slot in zip(old.state, new.state):
            old_values = old_slot[old_tensor.span].reshape(old_tensor.shape)
            new_slot[new_tensor.span].reshape(new_tensor.shape)[
                ..., : old_tensor.shape[-1]
            ] = old_values
    return replace(model, network=replace(new, steps_done=old.steps_done))


def init_model(spark: SparkSession, spec: NetworkSpec, seed: int) -> Model:
    """Create an untrained model with Xavier-initialized weights."""
    body_spec = replace(spec, embedding_rows=0)
    require_broadcastable(body_spec)
    return grow_embedding(
        spark, Model(Network.xavier(body_spec, seed)), spec.embedding_rows, seed
    )


def broadcast_network(spark: SparkSession, network: Network) -> Broadcast[Network]:
    require_broadcastable(network.spec)
    ship_package(spark)
    return spark.sparkContext.broadcast(network)


def map_with_network(
    df: DataFrame,
    network: Broadcast[Network],
    work: TaskFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``work`` to each partition using the full broadcast network, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        body, rows = network.value.split_embedding()
        return work(TaskModel(body, np.arange(len(rows)), rows), batches)

    return df.mapInArrow(process_partition, schema)


def _required_group_count(spark: SparkSession, spec: NetworkSpec, n_tokens: int) -> int:
    """Return how many groups to split ``n_tokens`` into so that each group's embedding rows fit in one task."""
    n_slots = task_slots(spark)
    return n_slots * (
        1
        + spec.dtype.itemsize
        * n_tokens
        * spec.embedding_width
        // (n_slots * GROUP_EMBEDDING_BYTES)
    )


def map_with_model(
    model: Model,
    df: DataFrame,
    token_ids_col: str,
    work: TaskFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``work`` to all rows using the model's weights, without its updater state.

    With an embedding table, rows are hash-partitioned into groups, and each group receives the embedding rows
    referenced in ``token_ids_col``. Token ids are deduplicated per group, so frequent words do not skew the join.
    """
    broadcast = model.shared_weights
    if not model.embedding:
        return map_with_network(df, broadcast, work, schema)
    hashed_df = materialize(
        df.withColumn("_group", F.xxhash64(F.monotonically_increasing_id()))
    )
    n_rows, n_tokens = hashed_df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.array_size(token_ids_col)))
    ).first()
    n_groups = _required_group_count(df.sparkSession, model.spec, max(n_rows, n_tokens))
    grouped_df = hashed_df.withColumn(
        "_group", F.pmod("_group", F.lit(n_groups)).cast("int")
    )
    group_tokens_df = grouped_df.select(
        F.col("_group").alias("_for"), F.explode(token_ids_col).alias("token_id")
    ).distinct()
    weights_df = model.embedding.rows.select(
        "token_id", F.col("weights").alias("state")
    )
    # Spark cannot estimate the size of newly initialized rows, so the hint keeps it from choosing a broadcast join.
    group_embeddings = (
        group_tokens_df.hint("shuffle_hash")
        .join(weights_df, "token_id")
        .repartitionById(n_groups, "_for")
        .groupBy("_for")
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_group(table: pa.Table, embeddings: pa.Table) -> pa.Table:
        task_model = TaskModel(
            broadcast.value, *_embedding_rows(embeddings, broadcast.value.spec)
        )
        batches = table.drop_columns("_group").to_batches(_ROWS_PER_BATCH)
        # Spark rejects a grouped result on any schema mismatch, even in the nullability of list elements.
        return (
            pa.Table.from_batches(work(task_model, iter(batches)))
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    return (
        grouped_df.repartitionById(n_groups, "_group")
        .groupBy("_group")
        .cogroup(group_embeddings)
        .applyInArrow(process_group, schema)
    )
