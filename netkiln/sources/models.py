"""Model saving and loading.

A saved model is a directory containing ``network.json`` (spec and step count), ``weights`` (Parquet with
``WEIGHTS_SCHEMA``), ``embedding`` if the embedding is stored as a table, and, for text classifiers, ``terms.json``
(text preprocessing settings). A catalog is a directory containing the ``networks`` and ``network_weights`` tables,
which store multiple named networks in the same layout.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netkiln.functions.columns import integer_divide
from netkiln.functions.text import Analyzer
from netkiln.nn.arrow import matrix_from_lists
from netkiln.nn.model import (
    EMBEDDING_SCHEMA,
    EmbeddingTable,
    Model,
    embedding_batch,
    has_small_embedding,
    require_broadcastable,
)
from netkiln.nn.network import Network
from netkiln.nn.spec import NetworkSpec
from netkiln.operators.encoding import FIRST_WORD_ID
from netkiln.operators.scoring import TextClassifier
from netkiln.runtime import run_concurrently, materialize, ship_package, create_small_df
from netkiln.sources import files
from netkiln.sources.commits import current_folder, publish, require_empty_location
from netkiln.sources.tables import scan_table
from netkiln.sources.vocabularies import load_vocabulary, save_vocabulary, to_stored

WEIGHTS_SCHEMA = "layer int, tensor string, slot string, shape array<int>, chunk int, vals array<double>"

_VALUES_PER_CHUNK = 4096
_BYTES_PER_FILE = 4 << 20
_TERMS_FILE = "terms.json"


class IncompleteModelError(ValueError):
    """Raised when stored weights are missing or do not match the network spec."""


def _weight_rows(network: Network) -> list[tuple]:
    """Convert a network's tensors to ``WEIGHTS_SCHEMA`` rows, flattened row-major and chunked per updater slot."""
    rows = []
    for slot, slot_values in zip(network.spec.slots, network.state.astype(np.float64)):
        for tensor in network.spec.tensors:
            values = slot_values[tensor.span]
            chunks = np.split(
                values, range(_VALUES_PER_CHUNK, len(values), _VALUES_PER_CHUNK)
            )
            rows += [
                (tensor.layer, tensor.name, slot, tensor.shape, *chunk)
                for chunk in enumerate(chunks)
            ]
    return rows


def weights_table(spark: SparkSession, network: Network) -> DataFrame:
    """Return a network's tensors as a DataFrame with ``WEIGHTS_SCHEMA``."""
    return create_small_df(spark, _weight_rows(network), WEIGHTS_SCHEMA)


def _model_metadata(
    spec: NetworkSpec, steps_done: int, with_updater: bool, table_rows: int | None
) -> dict:
    return asdict(spec) | {
        "steps_done": steps_done,
        "with_updater": with_updater,
        "embedding_table_rows": table_rows,
    }


def write_body_in_task(folder_uri: str, body: Network, embedding_rows: int) -> None:
    """Write a model without its embedding table. The tasks holding those rows write them to ``embedding``."""
    dtypes = (
        pa.int32(),
        pa.string(),
        pa.string(),
        pa.list_(pa.int32()),
        pa.int32(),
        pa.list_(pa.float64()),
    )
    columns = [
        pa.array(values, dtype)
        for values, dtype in zip(zip(*_weight_rows(body)), dtypes, strict=True)
    ]
    chunks = pa.table(
        columns, [field.split()[0] for field in WEIGHTS_SCHEMA.split(",")]
    )
    with files.create_in_task(folder_uri, "weights/body.parquet") as sink:
        pq.write_table(chunks, sink, compression="none", use_dictionary=False)
    with files.create_in_task(folder_uri, "network.json") as sink:
        sink.write(
            json.dumps(
                _model_metadata(
                    body.spec, body.steps_done, True, embedding_rows or None
                )
            ).encode()
        )


def _assemble(
    spec: NetworkSpec, chunks: pa.Table, slots: Sequence[str], steps_done: int
) -> Network:
    network = replace(Network.zeros(spec), steps_done=steps_done)
    chunks_by_key: dict[tuple, list] = {}
    for row, values in zip(chunks.drop_columns("vals").to_pylist(), chunks["vals"]):
        key = (row["layer"], row["tensor"], row["slot"], tuple(row["shape"]))
        chunks_by_key.setdefault(key, []).append(
            (row["chunk"], values.values.to_numpy())
        )
    for slot, slot_values in zip(slots, network.state):
        for tensor in spec.tensors:
            tensor_chunks = dict(
                chunks_by_key.get((tensor.layer, tensor.name, slot, tensor.shape), [])
            )
            if sum(map(len, tensor_chunks.values())) != slot_values[tensor.span].size:
                raise IncompleteModelError(
                    f"slot {slot!r} of {tensor} is missing or has the wrong size"
                )
            slot_values[tensor.span] = np.concatenate(
                [[], *(tensor_chunks[index] for index in sorted(tensor_chunks))]
            )
    return network


def _embedding_table(spec: NetworkSpec, chunks: DataFrame) -> EmbeddingTable:
    """Split embedding chunks at row boundaries and reassemble them into one row per token, on the executors."""
    width = spec.embedding_width
    start = F.col("start")
    token_id = F.col("token_id")
    window = (
        Window.partitionBy("slot")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes_df = chunks.select("slot", "chunk", F.size("vals").alias("size"))
    offsets_df = chunks.join(
        sizes_df.withColumn("start", F.zeroifnull(F.sum("size").over(window))),
        ["slot", "chunk"],
    )
    token_ids = F.sequence(
        integer_divide(start, width), integer_divide(start + F.col("size") - 1, width)
    )
    offset = F.greatest(token_id * width - start, F.lit(0))
    row_slice = F.slice(
        "vals",
        (offset + 1).cast("int"),
        ((token_id + 1) * width - start - offset).cast("int"),
    )
    segment = F.struct(
        F.array_position(F.lit(list(spec.slots)), F.col("slot")),
        start,
        row_slice.alias("part"),
    )
    segments_df = offsets_df.filter(F.col("size") > 0).withColumn(
        "token_id", F.explode(token_ids)
    )
    state_df = segments_df.groupBy(token_id).agg(
        F.flatten(F.sort_array(F.collect_list(segment))["part"]).alias("state")
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            stored_state = matrix_from_lists(batch["state"]).reshape(
                len(batch), -1, width
            )
            padded_state = np.zeros((len(batch), len(spec.slots), width), spec.dtype)
            padded_state[:, : stored_state.shape[1]] = stored_state
            yield embedding_batch(batch["token_id"].to_numpy(), padded_state)

    ship_package(chunks.sparkSession)
    return EmbeddingTable(
        materialize(state_df.mapInArrow(pack_batches, EMBEDDING_SCHEMA)),
        spec.embedding_rows,
    )


@dataclass(frozen=True)
class StoredModel:
    """A DataFrame-backed model that can be validated and saved without collecting weights to the driver.

    ``chunks`` holds the tensors of ``spec``, which has no embedding rows when an ``embedding`` table is present.
    """

    spec: NetworkSpec
    steps_done: int
    chunks: DataFrame
    embedding: EmbeddingTable | None = None
    with_updater: bool = True

    @staticmethod
    def of(spark: SparkSession, model: Model) -> StoredModel:
        network = model.network
        chunks = weights_table(spark, network).coalesce(
            1 + network.state.nbytes // _BYTES_PER_FILE
        )
        return StoredModel(network.spec, network.steps_done, chunks, model.embedding)

    @staticmethod
    def read(spark: SparkSession, folder: str) -> StoredModel:
        metadata = files.read_json(spark, f"{folder}/network.json")
        table_rows = metadata["embedding_table_rows"]
        embedding = None
        if not {"weights", "embedding" if table_rows else "weights"} <= set(
            files.list_names(spark, folder)
        ):
            raise IncompleteModelError(f"{folder} lacks its weights")
        if table_rows:
            embedding = EmbeddingTable(
                spark.read.schema(EMBEDDING_SCHEMA).parquet(f"{folder}/embedding"),
                table_rows,
            )
        spec = NetworkSpec.from_dict(metadata)
        chunks = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{folder}/weights")
        return StoredModel(
            spec, metadata["steps_done"], chunks, embedding, metadata["with_updater"]
        )

    @property
    def slots(self) -> tuple[str, ...]:
        return self.spec.slots if self.with_updater else self.spec.slots[:1]

    def _check_embedding(self) -> None:
        if self.embedding and self.embedding.rows.count() != self.embedding.size:
            raise IncompleteModelError(
                f"the embedding should have {self.embedding.size} rows"
            )

    def checked(self) -> StoredModel:
        """Validate that every tensor has the expected number of values in every slot, and return ``self``."""
        size_rows = (
            self.chunks.groupBy("layer", "tensor", "slot", "shape")
            .agg(F.sum(F.size("vals")))
            .collect()
        )
        actual_sizes = {
            (layer, name, slot, tuple(shape)): size
            for layer, name, slot, shape, size in size_rows
        }
        for tensor in self.spec.tensors:
            for slot in self.slots:
                if actual_sizes.get(
                    (tensor.layer, tensor.name, slot, tensor.shape), 0
                ) != math.prod(tensor.shape):
                    raise IncompleteModelError(
                        f"slot {slot!r} of {tensor} is missing or has the wrong size"
                    )
        self._check_embedding()
        return self

    def write(self, folder: str, with_updater: bool = True) -> None:
        """Write the model's files to a new directory."""
        output_model = (
            self if with_updater else replace(self, steps_done=0, with_updater=False)
        )
        weights_df = self.chunks.filter(F.col("slot").isin(*output_model.slots))
        weights_df.write.option("parquet.enable.dictionary", False).parquet(
            f"{folder}/weights"
        )
        if self.embedding:
            df = self.embedding.rows
            (
                df if output_model.with_updater else df.drop("updater_state")
            ).write.parquet(f"{folder}/embedding")
        table_rows = self.embedding.size if self.embedding else None
        metadata = _model_metadata(
            self.spec, output_model.steps_done, output_model.with_updater, table_rows
        )
        files.write_json(weights_df.sparkSession, f"{folder}/network.json", metadata)

    def save(
        self, location: str, overwrite: bool = False, with_updater: bool = True
    ) -> None:
        with publish(self.chunks.sparkSession, location, overwrite) as folder:
            self.write(folder, with_updater)

    def assemble(self) -> Model:
        """Build a ``Model`` for inference or training, collecting only the weights that will be broadcast.

        Large embeddings stay distributed. Updater state that was not saved is initialized to zero.
        """
        spec = self.spec
        chunks = self.chunks
        embedding = self.embedding
        self._check_embedding()
        if not has_small_embedding(spec):
            embedding = _embedding_table(
                spec, self.checked().chunks.filter(F.col("layer") == 0)
            )
            spec = replace(spec, embedding_rows=0)
            chunks = chunks.filter(F.col("layer") > 0)
        elif embedding and not self.with_updater:
            zeros = np.zeros((len(spec.slots) - 1, spec.embedding_width), spec.dtype)
            embedding = replace(
                embedding,
                rows=embedding.rows.withColumn("updater_state", F.lit(zeros.tobytes())),
            )
        require_broadcastable(spec)
        return Model(
            _assemble(spec, chunks.toArrow(), self.slots, self.steps_done), embedding
        )


def write_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Write a model's files to a new directory."""
    StoredModel.of(spark, model).write(folder)


def read_model(spark: SparkSession, folder: str) -> Model:
    """Read a model written by ``write_model``."""
    return StoredModel.read(spark, folder).assemble()


def save_model(
    spark: SparkSession,
    model: Model,
    location: str,
    overwrite: bool = False,
    with_updater: bool = True,
) -> None:
    """Save a model, by default including the updater state needed to resume training."""
    StoredModel.of(spark, model).save(location, overwrite, with_updater)


def _catalog_entries(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[dict]:
    networks_df = scan_table(spark, folder, "networks").filter(
        F.col("network").isin(*names)
    )
    entries = {row.network: row.asDict(recursive=True) for row in networks_df.collect()}
    if missing := set(names) - set(entries):
        raise FileNotFoundError(
            f"the catalog {folder} lacks the networks {sorted(missing)}"
        )
    return [entries[name] for name in names]


def load_spec(spark: SparkSession, folder: str, name: str) -> NetworkSpec:
    """Load a network's spec from a catalog without reading any weights."""
    return NetworkSpec.from_dict(*_catalog_entries(spark, folder, [name]))


def open_catalog(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, StoredModel]:
    """Return a ``StoredModel`` for each named network in a catalog, in the order of ``names``."""
    models = {}
    for entry in _catalog_entries(spark, folder, names):
        chunks = scan_table(spark, folder, "network_weights").filter(
            F.col("network") == entry["network"]
        )
        spec = NetworkSpec.from_dict(entry)
        if spec.reads_sequences:
            first_chunk = chunks.filter(F.col("layer") == 0).select("shape").first()
            spec = replace(
                spec, embedding_rows=first_chunk.shape[0] if first_chunk else 1
            )
        models[entry["network"]] = StoredModel(
            spec, entry["steps_done"], chunks.drop("network")
        )
    return models


def load_catalog(spark: SparkSession, folder: str, *names: str) -> dict[str, Model]:
    return {
        name: stored_model.assemble()
        for name, stored_model in open_catalog(spark, folder, *names).items()
    }


def open_model(spark: SparkSession, location: str) -> StoredModel:
    """Return the ``StoredModel`` at ``location``, raising ``IncompleteModelError`` if it is incomplete."""
    return StoredModel.read(spark, current_folder(spark, location)).checked()


def load_model(spark: SparkSession, location: str, name: str | None = None) -> Model:
    """Load the model saved at ``location`` or, if ``name`` is given, that network from the catalog at ``location``."""
    return (
        load_catalog(spark, location, name)[name]
        if name
        else read_model(spark, current_folder(spark, location))
    )


def require_matching_vocabularies(classifier: TextClassifier) -> None:
    """Raise ``ValueError`` unless the vocabulary indices exactly match the model's embedding rows and outputs."""
    spec = classifier.model.spec
    index = F.col("token_index")
    vocab_df = to_stored(classifier.words).unionByName(to_stored(classifier.labels))
    actual_ranges = (
        vocab_df.groupBy("kind")
        .agg(F.min(index), F.max(index) + 1, F.count("*"))
        .collect()
    )
    required_ids = {
        "word": range(FIRST_WORD_ID, spec.embedding_rows),
        "label": range(spec.n_outputs),
    }
    expected_ranges = {
        (kind, ids.start, ids.stop, len(ids))
        for kind, ids in required_ids.items()
        if ids
    }
    if not spec.reads_sequences or set(map(tuple, actual_ranges)) != expected_ranges:
        raise ValueError(
            f"the model needs the indices {required_ids}, but the vocabularies have {actual_ranges}"
        )


def load_text_classifier(
    spark: SparkSession,
    model_at: str,
    words_at: str,
    labels_at: str,
    network: str | None = None,
    **custom: Callable[[Column], Column],
) -> TextClassifier:
    """Load a model with its preprocessing settings and both vocabularies, and validate that they are compatible.

    Both vocabularies may be stored in one table. If the model was trained with a custom ``cleaner`` or ``tokenizer``,
    loading fails unless it is passed again. Models without saved settings, such as catalog models, use the defaults.
    """
    settings = Analyzer().to_settings() | {"use_unk": True}
    if not network and files.has_content(
        spark, folder := current_folder(spark, model_at), _TERMS_FILE
    ):
        settings = files.read_json(spark, f"{folder}/{_TERMS_FILE}")
    analyzer = Analyzer.from_settings(settings, **custom)
    words = load_vocabulary(spark, words_at, "word")
    labels = load_vocabulary(spark, labels_at, "label")
    classifier = TextClassifier(
        load_model(spark, model_at, network),
        words,
        labels,
        analyzer,
        settings["use_unk"],
    )
    require_matching_vocabularies(classifier)
    return classifier


def save_text_classifier(
    classifier: TextClassifier,
    model_at: str,
    words_at: str,
    labels_at: str,
    overwrite: bool = False,
) -> None:
    """Save a classifier's model, updater state, preprocessing settings and both vocabularies."""
    spark = classifier.words.sparkSession
    settings = classifier.analyzer.to_settings() | {"use_unk": classifier.use_unk}
    for location in (words_at, labels_at):
        require_empty_location(spark, location, overwrite)
    with publish(spark, model_at, overwrite) as folder:
        files.write_json(spark, f"{folder}/{_TERMS_FILE}", settings)
        run_concurrently(
            spark,
            lambda: write_model(spark, classifier.model, folder),
            lambda: save_vocabulary(classifier.words, words_at, overwrite),
            lambda: save_vocabulary(classifier.labels, labels_at, overwrite),
        )


def classifier_locations(folder: str) -> tuple[str, str, str]:
    """Return the model, word vocabulary and label vocabulary paths of a text classifier stored under ``folder``."""
    return f"{folder}/model", f"{folder}/words", f"{folder}/labels"
