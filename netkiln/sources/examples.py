"""Example datasets stored as Parquet with ``id``, ``features`` and ``label`` columns, partitioned by ``split``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.operators.batching import SPLITS
from netkiln.runtime import session_settings
from netkiln.sources import files
from netkiln.sources.commits import publish, read_table

EXAMPLE_COLUMNS = {
    "id": "bigint",
    "features": "array<double>",
    "label": "int",
    "split": "string",
}

# Concurrent writers let a task keep one file open per split, which avoids sorting its rows by split first.
_FILE_PER_SPLIT = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def require_columns(df: DataFrame, expected: dict[str, str], source: str) -> None:
    """Raise ``ValueError`` if an expected column is missing or has the wrong type."""
    actual = dict(df.dtypes)
    mismatches = {
        name: actual.get(name)
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    }
    if mismatches:
        raise ValueError(
            f"{source} should have the columns {expected}, but has {mismatches}"
        )


def write_splits(examples: DataFrame, folder: str) -> None:
    """Write examples to a new directory, partitioned by split."""
    require_columns(examples, EXAMPLE_COLUMNS, "an example set")
    with session_settings(examples.sparkSession, _FILE_PER_SPLIT):
        examples.write.partitionBy("split").parquet(folder)
    if not files.has_content(examples.sparkSession, folder, "split=*"):
        # An empty partitioned write produces no data files, so write an empty partition to preserve the schema.
        examples.drop("split").filter(F.lit(False)).write.parquet(
            f"{folder}/split={SPLITS[0]}"
        )


def write_examples(examples: DataFrame, location: str, overwrite: bool = False) -> None:
    """Atomically write examples, partitioned so that each split can be read on its own. Extra columns are kept."""
    with publish(examples.sparkSession, location, overwrite) as folder:
        write_splits(examples, folder)


def read_examples(
    spark: SparkSession, location: str, split: str | None = None
) -> DataFrame:
    """Read an example dataset, or one of its splits, and validate the schema."""
    examples = read_table(spark, location)
    require_columns(examples, EXAMPLE_COLUMNS, location)
    return examples if split is None else examples.filter(F.col("split") == split)


def examples_from_arrays(
    spark: SparkSession,
    features: Sequence[Sequence[float]],
    targets: Sequence[Sequence[float]],
) -> DataFrame:
    """Create a DataFrame of ``row_id``, ``features`` and ``targets`` from two in-memory matrices."""
    if len(features) != len(targets):
        raise ValueError(
            f"{len(features)} rows of features do not match {len(targets)} rows of targets"
        )
    rows = [
        (index, [*map(float, x)], [*map(float, y)])
        for index, (x, y) in enumerate(zip(features, targets))
    ]
    return spark.createDataFrame(
        rows, "row_id long, features array<double>, targets array<double>"
    )
