"""List and read a folder of input files on any file system that Spark supports.

If Python tasks can access the folder directly, they do both. Otherwise the listing is streamed through the driver
using the session's Hadoop configuration, and Spark's reader loads the files by path. The driver holds at most one
batch of paths at a time. Both approaches include every file, even empty and hidden ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platequant.plans.workspace import new_folder
from platequant.sources.files import (
    CONTENTS_SCHEMA,
    LISTING_ENTRIES_PER_TASK,
    LISTING_SCHEMA,
    list_files,
    read_files,
    repartition_by_file_count,
    to_spark_schema,
)
from platequant.sources.hadoop_files import tasks_can_open
from platequant.sources.paths import (
    exists,
    resolve_hadoop_path,
    literal_path,
    make_folder,
    qualify_path,
)

# File names that Spark's readers skip, even when given the exact path.
_HIDDEN_NAME_PATTERN = re.compile(r"(^|/)[._][^/]*$|\._COPYING_$")
_LOCATION_SCHEMA = pa.schema(
    [
        ("location", pa.string()),
        CONTENTS_SCHEMA.field("path"),
        CONTENTS_SCHEMA.field("modified_at"),
    ]
)


def list_folder(
    spark: SparkSession, folder: str, batch_files: int = LISTING_ENTRIES_PER_TASK
) -> DataFrame:
    """Return a snapshot of the relative ``path``, ``modified_at`` (UTC) and ``n_bytes`` of all files under a folder."""
    if tasks_can_open(spark, folder):
        return list_files(spark, folder, batch_files)
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    batches = _batched(_walk_files(*resolve_hadoop_path(spark, folder)), batch_files)
    return _stored(
        spark,
        (_create_dataframe(spark, batch, LISTING_SCHEMA) for batch in batches),
        LISTING_SCHEMA,
    ).drop("is_folder")


def read_listed_files(
    listing: DataFrame,
    folder: str,
    suffix: str = "",
    batch_files: int = LISTING_ENTRIES_PER_TASK,
) -> DataFrame:
    """Return the ``path``, ``modified_at`` (UTC) and ``content`` of each file in ``listing``, read from ``folder``.

    Files without the given ``suffix`` are never opened, have null content, and do not need to exist anymore.
    """
    spark = listing.sparkSession
    if tasks_can_open(spark, folder):
        return read_files(listing, folder, suffix)
    root = qualify_path(spark, folder).rstrip("/")
    paths = (row.path for row in repartition_by_file_count(listing).toLocalIterator())
    return _stored(
        spark,
        (
            _read_file_batch(spark, root, batch, suffix)
            for batch in _batched(paths, batch_files)
        ),
        CONTENTS_SCHEMA,
    )


def _batched(items: Iterator, size: int) -> Iterator[list]:
    while batch := list(islice(items, size)):
        yield batch


def _create_dataframe(
    spark: SparkSession, rows: list[dict], schema: pa.Schema
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, schema), to_spark_schema(schema)
    )


def _stored(
    spark: SparkSession, batch_dfs: Iterator[DataFrame], schema: pa.Schema
) -> DataFrame:
    """Materialize the batches as one table in the shared folder, writing each before building the next."""
    table_path = new_folder(spark, "files")
    make_folder(spark, table_path)
    for batch_df in batch_dfs:
        batch_df.write.mode("append").parquet(table_path)
    return spark.read.schema(to_spark_schema(schema)).parquet(literal_path(table_path))


def _to_listing_row(path: str, status: JavaObject) -> dict:
    return {
        "path": path,
        "modified_at": 1000 * status.getModificationTime(),
        "n_bytes": status.getLen(),
    }


def _walk_files(
    filesystem: JavaObject, folder: JavaObject, prefix: str = ""
) -> Iterator[dict]:
    entries = filesystem.listStatusIterator(folder)
    while entries.hasNext():
        status = entries.next()
        path = prefix + status.getPath().getName()
        if status.isDirectory():
            yield from _walk_files(filesystem, status.getPath(), f"{path}/")
        else:
            yield _to_listing_row(path, status)


def _read_file_batch(
    spark: SparkSession, root: str, paths: list[str], suffix: str
) -> DataFrame:
    """Read one batch of files. Hidden files are read from copies that Hadoop streams to the shared folder."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    staging_dir = qualify_path(spark, new_folder(spark, "hidden-files"))
    to_hadoop_path, (source_fs, _), (staging_fs, _) = (
        hadoop.Path,
        resolve_hadoop_path(spark, root),
        resolve_hadoop_path(spark, staging_dir),
    )
    unopened_files, metadata_by_location = [], {}
    for path in paths:
        source_path = to_hadoop_path(f"{root}/{path}")
        matches_suffix = path.endswith(suffix)
        metadata = (
            _to_listing_row(path, source_fs.getFileStatus(source_path))
            if matches_suffix or source_fs.exists(source_path)
            else {"path": path}
        )
        if not matches_suffix or not metadata["n_bytes"]:
            unopened_files.append(
                {**metadata, "content": b"" if matches_suffix else None}
            )
        elif _HIDDEN_NAME_PATTERN.search(path):
            staging_path = f"{staging_dir}/{len(metadata_by_location)}"
            hadoop.FileUtil.copy(
                source_fs,
                source_path,
                staging_fs,
                to_hadoop_path(staging_path),
                False,
                source_fs.getConf(),
            )
            metadata_by_location[staging_path] = metadata
        else:
            metadata_by_location[f"{root}/{path}"] = metadata

    metadata_df = _create_dataframe(
        spark,
        [
            {**metadata, "location": location}
            for location, metadata in metadata_by_location.items()
        ],
        _LOCATION_SCHEMA,
    )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    contents_df = reader.load(list(map(literal_path, metadata_by_location))).selectExpr(
        "path AS location", "content"
    )
    return _create_dataframe(spark, unopened_files, CONTENTS_SCHEMA).unionByName(
        contents_df.join(F.broadcast(metadata_df), "location").drop("location")
    )
