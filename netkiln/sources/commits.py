"""Atomic, versioned writes that never delete existing data.

Each write goes to a new numbered directory under ``_versions`` and is committed by creating an empty marker file of
the same name under ``_commits``. A job that fails mid-write therefore leaves the previous version readable, and an
overwrite simply commits a newer version. Plain Parquet readers ignore both directories, so they cannot return
superseded rows by mistake; use ``read_table`` instead. Concurrent writes to one location are not supported.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.operators.joins import lookup_join
from netkiln.sources import files

_MARKERS = "_commits"
_VERSIONS = "_versions"
_KEYS = "_keys.json"

# Tags of commits that supersede all earlier commits: a full overwrite, or a compaction of the existing data.
FULL, COMPACTED = "full", "compacted"


@dataclass(frozen=True)
class Commit:
    number: int
    tag: str
    folder: str


def _iter_commits_desc(
    spark: SparkSession, location: str, tag: str = "*"
) -> Iterator[Commit]:
    for name in files.list_names(
        spark, f"{location}/{_MARKERS}", f"v{'?' * 9}-{'?' * 8}-{tag}"
    ):
        number, _, commit_tag = name.split("-", 2)
        yield Commit(
            int(number.removeprefix("v")),
            commit_tag,
            f"{location}/{_VERSIONS}/_commit={name}",
        )


def last_commit(spark: SparkSession, location: str, tag: str = "*") -> Commit | None:
    """Return the latest commit or, if ``tag`` is given, the latest with that tag since the last overwrite."""
    latest = next(_iter_commits_desc(spark, location, tag), None)
    last_overwrite = (
        next(_iter_commits_desc(spark, location, FULL), None)
        if latest and tag != "*"
        else None
    )
    return None if last_overwrite and last_overwrite.number > latest.number else latest


def next_commits(
    spark: SparkSession, location: str, tag: str, count: int
) -> list[tuple[str, str]]:
    """Return the data directory and marker path of the next ``count`` commits, relative to ``location``."""
    previous = last_commit(spark, location)
    start = previous.number + 1 if previous else 0
    names = (
        f"v{number:09d}-{uuid.uuid4().hex[:8]}-{tag}"
        for number in range(start, start + count)
    )
    return [(f"{_VERSIONS}/_commit={name}", f"{_MARKERS}/{name}") for name in names]


@contextmanager
def new_commit(spark: SparkSession, location: str, tag: str = FULL) -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block exits without an exception."""
    ((folder, marker),) = next_commits(spark, location, tag, 1)
    yield f"{location}/{folder}"
    files.write_bytes(spark, f"{location}/{marker}", b"")


def require_empty_location(
    spark: SparkSession, location: str, overwrite: bool = False
) -> None:
    """Raise ``FileExistsError`` if ``location`` is not empty, unless ``overwrite`` is set."""
    if not overwrite and files.has_content(spark, location):
        raise FileExistsError(f"{location} is not empty")


def publish(
    spark: SparkSession, location: str, overwrite: bool = False
) -> AbstractContextManager[str]:
    """Like ``new_commit``, but replace all existing data. A non-empty location requires ``overwrite``."""
    require_empty_location(spark, location, overwrite)
    return new_commit(spark, location)


def _has_plain_files(spark: SparkSession, location: str) -> bool:
    return files.has_content(spark, location, "[^_]*")


def current_folder(spark: SparkSession, location: str) -> str:
    """Return the latest commit's directory, or ``location`` itself if it was written by another tool."""
    if commit := last_commit(spark, location):
        return commit.folder
    if not _has_plain_files(spark, location):
        raise FileNotFoundError(f"nothing complete is stored at {location}")
    return location


def write_table(df: DataFrame, location: str, overwrite: bool = False) -> DataFrame:
    """Atomically write ``df`` as Parquet and return a DataFrame backed by the written files."""
    with publish(df.sparkSession, location, overwrite) as folder:
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_small_table(
    spark: SparkSession, table: pa.Table, location: str, overwrite: bool = False
) -> None:
    """Atomically write a small Arrow table from the driver, without running a Spark job."""
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    with publish(spark, location, overwrite) as folder:
        files.write_bytes(spark, f"{folder}/rows.parquet", buffer.getvalue())


def quarantine(rejected_df: DataFrame, location: str) -> DataFrame:
    """Write rejected rows to a quarantine table for inspection, overwriting those of any previous run."""
    return write_table(rejected_df, location, overwrite=True)


def append_once(df: DataFrame, location: str, tag: str) -> DataFrame:
    """Append ``df`` idempotently, skipping the write if ``tag`` is already committed. Return that commit's rows."""
    if commit := last_commit(df.sparkSession, location, tag):
        folder = commit.folder
    else:
        with new_commit(df.sparkSession, location, tag) as folder:
            df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def live_commits(spark: SparkSession, location: str) -> list[Commit]:
    """Return the commits in the current snapshot, oldest first: the last overwrite or compaction and all later ones."""
    commits = []
    for commit in _iter_commits_desc(spark, location):
        commits.append(commit)
        if commit.tag in (FULL, COMPACTED):
            break
    return commits[::-1]


def superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """Return the directories of superseded commits. They are no longer read, so the table owner may delete them."""
    return [commit.folder for commit in _iter_commits_desc(spark, location)][
        len(live_commits(spark, location)) :
    ]


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current snapshot of a published, appended or upserted table, or read plain Parquet."""
    return _read_current_rows(spark, location, narrow=lambda df: df)


def _read_current_rows(
    spark: SparkSession, location: str, narrow: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge the live commits, first applying ``narrow`` to filter out every version of the unwanted keys."""
    folders = [commit.folder for commit in live_commits(spark, location)] or [
        current_folder(spark, location)
    ]
    if len(folders) == 1:
        return narrow(spark.read.parquet(*folders))
    versions_df = narrow(
        spark.read.option("basePath", f"{location}/{_VERSIONS}").parquet(*folders)
    )
    data_columns = [name for name in versions_df.columns if name != "_commit"]
    if files.has_content(spark, folders[-1], _KEYS):
        keys = files.read_json(spark, f"{folders[-1]}/{_KEYS}")["keys"]
        latest_values = (
            F.max_by(name, "_commit").alias(name)
            for name in versions_df.columns
            if name not in keys
        )
        versions_df = versions_df.groupBy(*keys).agg(*latest_values)
    return versions_df.select(*data_columns)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one row per key.

    An upsert writes only the given rows and the key column names, and reads return the latest row for each key.
    After ``compact_after`` upserts, the table is compacted into a single commit to keep reads cheap.
    """

    spark: SparkSession
    location: str
    keys: Sequence[str]
    compact_after: int = 32

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Insert or replace rows, which must have unique keys. Repeating a committed ``tag`` is a no-op."""
        if _has_plain_files(self.spark, self.location) and not last_commit(
            self.spark, self.location
        ):
            raise FileExistsError(
                f"{self.location} was written by another tool; upsert into a copy of it"
            )
        if tag and last_commit(self.spark, self.location, tag):
            return
        with new_commit(self.spark, self.location, tag or "upsert") as folder:
            df.write.parquet(folder)
            files.write_json(self.spark, f"{folder}/{_KEYS}", {"keys": list(self.keys)})
        if len(live_commits(self.spark, self.location)) > self.compact_after:
            with new_commit(self.spark, self.location, COMPACTED) as folder:
                self.read().write.parquet(folder)

    def read(self) -> DataFrame:
        return read_table(self.spark, self.location)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in ``keys_df`` (null-safe). If it is small, only matches are shuffled."""
        join_key = F.struct(*self.keys).alias("_key")

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return lookup_join(
                df.select("*", join_key),
                keys_df.select(join_key),
                ["_key"],
                "_key",
                "semi",
            ).drop("_key")

        return _read_current_rows(self.spark, self.location, filter_by_keys)
