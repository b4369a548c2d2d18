"""Path resolution and file system helpers for Spark (via Hadoop) and Python tasks (via Arrow)."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path.

    A path without a scheme resolves to the cluster's default file system, not an executor's local disk.
    """
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files under a folder recursively."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getFileCount()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.part")
    with closing(filesystem.create(staging_path)) as stream:
        stream.write(text.encode())
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        staging_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was created by another writer")


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a qualified path, and the path within that file system."""
    scheme, path = qualified_path.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
