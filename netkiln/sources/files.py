"""File utilities built on the Hadoop FileSystem API, so that they support any path Spark can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> Iterator[str]:
    """Iterate over the names in ``folder`` that match a glob, in descending order. A missing directory yields none.

    Names are fetched lazily because each one requires calls into the JVM.
    """
    filesystem, glob_path = resolve(spark, f"{folder}/{pattern}")
    return (
        status.getPath().getName()
        for status in reversed(filesystem.globStatus(glob_path) or ())
    )


def has_content(spark: SparkSession, path: str, pattern: str = "*") -> bool:
    """Return whether ``path`` is a file, or a directory with an entry matching ``pattern``."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.isFile(hadoop_path) or any(list_names(spark, path, pattern))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, resolving mount points so that other clients can use it."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.resolvePath(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory and return its fully qualified URI."""
    filesystem, hadoop_path = resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)
    return full_uri(spark, folder)


def task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for accessing a URI from a Python task."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_files(folder_uri: str) -> list[tuple[str, int]]:
    """Recursively list the relative path and size of each file, including empty files, which Spark's readers skip.

    As in Spark, files and directories whose names start with an underscore or a dot are treated as hidden.
    """
    filesystem, root = task_filesystem(folder_uri)
    file_infos = filesystem.get_file_info(FileSelector(root, recursive=True))
    entries = (
        (info.path.removeprefix(root).lstrip("/"), info.size)
        for info in file_infos
        if info.is_file
    )
    return sorted(
        entry
        for entry in entries
        if not any(part.startswith(("_", ".")) for part in entry[0].split("/"))
    )


def open_in_task(uri: str, name: str | None = None) -> pa.NativeFile:
    """Open ``uri``, or the relative path ``name`` under it, for reading from a Python task.

    Tasks use Arrow filesystems, which support shared mounts, HDFS, S3 and GCS.
    """
    filesystem, path = task_filesystem(uri)
    return filesystem.open_input_file(f"{path}/{name}" if name else path)


@contextmanager
def create_in_task(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file from a Python task, under a directory created by ``make_folder``.

    Data goes to an underscore-prefixed temporary file, which readers skip, and is renamed once complete. A failed
    task therefore never exposes a partial file, and a retry overwrites the files completed by the earlier attempt.
    """
    filesystem, root = task_filesystem(folder_uri)
    temp_path = f"{root}/_{uuid.uuid4().hex}"
    final_path = f"{root}/{name}"
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    filesystem.create_dir(final_path.rpartition("/")[0])
    filesystem.move(temp_path, final_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    filesystem, hadoop_path = resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
