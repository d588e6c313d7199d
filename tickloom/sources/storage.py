"""Shared file system helpers for small files, working directories and intermediate tables.

Paths are resolved through the Hadoop FileSystem API, so any storage Spark can access is supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import shared_folder

# Temporary directories created inside the innermost ``freeing_intermediates`` block.
_scoped_temp_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The names directly inside a folder; none if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file; None if the file is empty or does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    )
    try:
        return reader.readLine()
    finally:
        reader.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, line: str = "") -> None:
    """Write a one-line marker file that records job progress."""
    write_bytes(spark, path, line.encode())


def generate_work_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the session's shared directory, which survives executor loss."""
    return f"{shared_folder(spark)}/tickloom/{label}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory that is deleted on application exit at the latest."""
    folder = generate_work_path(spark, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_temp_folders.get([]).append(folder)
    return folder


@contextmanager
def freeing_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary directories and tables created inside the block."""
    temp_folders: list[str] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            _delete_temp_folder(spark, folder)


def _delete_temp_folder(spark: SparkSession, temporary_folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, temporary_folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary directory and read it back.

    This truncates the lineage, avoids recomputation across consumers, and gives Spark accurate
    size statistics, so it broadcasts the DataFrame in a join only if it is small.
    """
    return _write_and_read_back(df, create_temp_folder(df.sparkSession, "intermediate"))


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order and materialize each result, storing at most two at a time."""
    spark, previous_folder = df.sparkSession, None
    for step in steps:
        folder = create_temp_folder(spark, "intermediate")
        df = _write_and_read_back(step(df), folder)
        if previous_folder:
            _delete_temp_folder(spark, previous_folder)
        previous_folder = folder
    return df


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    table_path = f"{folder}/rows"
    df.write.parquet(table_path)
    return df.sparkSession.read.schema(df.schema).parquet(table_path)
