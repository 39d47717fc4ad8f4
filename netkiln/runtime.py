"""Spark session utilities: shared scratch storage, checkpointing and shipping this package to executors."""

from __future__ import annotations

import atexit
import functools
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netkiln.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Keep row groups small: scratch rows can be hundreds of kilobytes, and a reader decodes up to a row group at once.
_SCRATCH_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.enable.dictionary": False}

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with this package's defaults. ``spark-submit`` sets the master unless given."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName(name).config(map=defaults | (settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, based on the default parallelism."""
    return spark.sparkContext.defaultParallelism


def barrier_slots(spark: SparkSession) -> int:
    """Return the maximum task count of a barrier stage, or 0 under dynamic allocation, where Spark rejects them."""
    if (
        spark.sparkContext.getConf()
        .get("spark.dynamicAllocation.enabled", "false")
        .lower()
        == "true"
    ):
        return 0
    jvm_sc = spark.sparkContext._jsc.sc()
    return jvm_sc.maxNumConcurrentTasks(
        jvm_sc.resourceProfileManager().defaultResourceProfile()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = _local_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="netkiln-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it is cheap to reuse and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def broadcasting[T](spark: SparkSession, value: T) -> Iterator[Broadcast[T]]:
    """Broadcast a bounded-size value and destroy it on exit. Materialize any results needed after the block."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def arrow_table(rows: Sequence[Sequence | dict], schema: str) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows. Using Arrow avoids the Python tasks that a list would launch."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return create_small_df(spark, [], schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def run_in_background[T](spark: SparkSession, action: Callable[[], T]) -> Future[T]:
    """Run a Spark action asynchronously on a background thread that inherits the caller's job group."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run a few independent actions concurrently so that each can use the task slots the others leave idle."""
    futures = [run_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]


class ScratchTable:
    """A temporary Parquet table in the shared directory, for loops that must free storage between iterations."""

    def __init__(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()):
        self._folder = scratch_folder(df.sparkSession, name)
        df.write.options(**_SCRATCH_OPTIONS).partitionBy(*partition_by).parquet(
            self._folder
        )
        self.rows = df.sparkSession.read.schema(df.schema).parquet(self._folder)

    def drop(self) -> None:
        """Delete the table's directory."""
        filesystem, hadoop_path = files.resolve(self.rows.sparkSession, self._folder)
        filesystem.delete(hadoop_path, True)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that Python tasks can import it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive was submitted with --py-files, so the executors already have it.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            path = f"{scratch_folder(spark, package_dir.name)}.zip"
            files.write_bytes(spark, path, buffer.getvalue())
            sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
