"""File utilities for any Hadoop-compatible file system."""

import secrets
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

OWN_MARK = secrets.token_hex(8)

_NO_FILE_SYSTEM = ("UnsupportedFileSystemException", "ClassNotFoundException")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory.

    Malformed paths and unsupported schemes return False. Other file system errors propagate.
    """
    try:
        fs, hadoop_path = _get_fs_and_path(spark, path)
    except IllegalArgumentException:
        return False
    except Py4JJavaError as error:
        if any(cause in error.java_exception.toString() for cause in _NO_FILE_SYSTEM):
            return False
        raise
    return fs.isDirectory(hadoop_path)


def ensure_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a file or directory if this process created it, as indicated by ``OWN_MARK`` in its name.

    Return whether it was deleted.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return OWN_MARK in hadoop_path.getName() and fs.delete(hadoop_path, True)


def has_input_files(rows: DataFrame) -> bool:
    return len(rows._jdf.inputFiles()) > 0


def get_input_paths(rows: DataFrame) -> list[str]:
    """Return the URL-decoded paths of the DataFrame's input files."""
    return list(map(unquote, rows._jdf.inputFiles()))


def get_input_file_sizes(rows: DataFrame, max_files: int) -> list[int]:
    """Return the size in bytes of each input file, or an empty list if there are more than ``max_files``."""
    spark = rows.sparkSession
    uris = rows._jdf.inputFiles()
    if len(uris) > max_files:
        return []
    resolved_paths = (
        _get_fs_and_path(spark, getattr(spark._jvm, "java.net.URI")(uri))
        for uri in uris
    )
    return [
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    ]


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing and renaming a temporary file. Raise if ``path`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has created {path}")


def append_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a Parquet directory.

    Each append stages its files under its own attempt id. With the default id, Hadoop's output committer would
    also commit the completed tasks of an earlier append that was killed, duplicating their rows.
    """
    attempt_id = str(1 + secrets.randbelow(2**30))
    writer = rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
    writer.option("mapreduce.output.basename", f"part-{OWN_MARK}").partitionBy(
        *partition_by
    ).parquet(path)
