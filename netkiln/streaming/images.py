"""Streaming image jobs: raw file ingestion and classifier evaluation on labelled images."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from netkiln.functions.images import (
    NUM_DIGIT_CLASSES,
    pack_pixels,
    pixel_sum,
    unpack_pixels,
)
from netkiln.nn.model import Model
from netkiln.operators.evaluation import confusion_matrix
from netkiln.operators.examples import is_labeled_image
from netkiln.operators.scoring import predict_classes
from netkiln.runtime import ship_package
from netkiln.sources.commits import append_once, last_commit, new_commit
from netkiln.sources.examples import read_examples, write_splits
from netkiln.sources.idx import decode_shards, unsound_shards
from netkiln.streaming.repeats import deduplicate_by_key
from netkiln.streaming.sinks import StreamJob, upsert_aggregate, write_micro_batches

_FILE_COLUMNS = ["kind", "split", "modified_micros", "payload"]
_PENDING_FILE_SCHEMA = "kind string, split string, modified_micros long, payload binary"
_EMITTED_MARKER = (None, None, None, None)

# Each row is a whole file or an image of doubles, so the default 10,000-row batches would use gigabytes per executor.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def _pair_shard_files(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Buffer a shard's first file in state until the second arrives, then emit both and keep only a small marker.

    A stream-stream join without a watermark would retain every payload in state indefinitely.
    """
    buffered = [tuple(state.get)] if state.exists else []
    incoming = [
        file
        for pdf in arrivals
        for file in pdf[_FILE_COLUMNS].itertuples(index=False, name=None)
    ]
    if buffered == [_EMITTED_MARKER]:
        return
    by_kind = {
        kind: (kind, split, int(modified), bytes(payload))
        for kind, split, modified, payload in incoming + buffered
    }
    if len(by_kind) == 1:
        state.update(*by_kind.values())
    else:
        state.update(_EMITTED_MARKER)
        yield pd.DataFrame(
            [(*key, *file) for file in by_kind.values()],
            columns=["shard_id", *_FILE_COLUMNS],
        )


def summarize_shards(examples: DataFrame) -> DataFrame:
    """Return the image count, label counts and sum of pixel bytes for each ingested shard."""
    return examples.groupBy("shard_id", "split", "ready_at").agg(
        F.count("*").alias("images"),
        F.array(
            *(F.count_if(F.col("label") == label) for label in range(NUM_DIGIT_CLASSES))
        ).alias("label_counts"),
        F.sum(pixel_sum("features")).alias("pixel_sum"),
    )


def ingest_image_stream(files: DataFrame, output_at: str) -> StreamJob:
    """Append each complete, valid shard's images to ``sets`` exactly once, and log invalid pairs in ``quarantine``."""
    spark = files.sparkSession
    sets_path = f"{output_at}/sets"

    def write_batch(batch_df: DataFrame, commit_tag: str) -> None:
        append_once(unsound_shards(batch_df), f"{output_at}/quarantine", commit_tag)
        if last_commit(spark, sets_path, commit_tag):
            return
        images = decode_shards(
            batch_df.withColumn("modified_at", F.timestamp_micros("modified_micros"))
        )
        features = unpack_pixels("pixels", scaled=True)
        examples = images.withColumns(
            {"id": F.xxhash64("shard_id", "image_no"), "features": features}
        )
        with new_commit(spark, sets_path, commit_tag) as commit_dir:
            write_splits(examples.drop("pixels"), commit_dir)

    ship_package(spark)
    files_df = files.withColumn("modified_micros", F.unix_micros("modified_at")).select(
        "shard_id", *_FILE_COLUMNS
    )
    paired_df = files_df.groupBy("shard_id").applyInPandasWithState(
        _pair_shard_files,
        f"shard_id long, {_PENDING_FILE_SCHEMA}",
        _PENDING_FILE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    writer = write_micro_batches(paired_df, output_at, write_batch)
    return StreamJob(
        writer,
        lambda: summarize_shards(read_examples(spark, sets_path)),
        _SMALL_ARROW_BATCH_CONF,
    )


def evaluate_image_stream(images: DataFrame, output_at: str, model: Model) -> StreamJob:
    """Maintain a classifier's cumulative confusion matrix over deduplicated, labelled images in ``confusion_matrix``."""
    pixels = pack_pixels("pixels").alias("pixels")
    deduped_df = deduplicate_by_key(
        images.where(is_labeled_image()).select("image_id", "label", pixels),
        ["image_id"],
    )
    matrix_df = confusion_matrix(
        predict_classes(model, deduped_df, "pixels")
    ).withColumnRenamed("examples", "images")
    return upsert_aggregate(
        matrix_df, output_at, "confusion_matrix", ["label", "prediction"]
    )
