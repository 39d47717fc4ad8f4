"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop rows whose key has already been seen, with no time limit. Only the keys are stored in state.

    On a stream, Spark shuffles all duplicates of a key to one task before dropping any. Each Arrow batch is
    therefore deduplicated map-side first, so that a hot key does not overload that task.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )
