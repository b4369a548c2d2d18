"""List, read and write many small files on the executors.

Spark's ``binaryFile`` source holds the entire listing in one process, and silently skips empty files and names
that start with ``_`` or ``.``. A laboratory has to account for every export, so this module builds the listing
as a DataFrame, which can also be filtered or joined before any file is opened.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from platequant.plans.workspace import checkpoint
from platequant.sources.paths import exists, resolve_arrow_path, qualify_path

STAGING_FOLDER = "_staging"
# Files a write may leave next to its output: staging files from aborted attempts, and Hadoop checksums.
AUXILIARY_FILE_PATTERN = rf"(^|/)({STAGING_FOLDER}/\w+(\.part$|/)|\.[^/]+\.crc$)"
LISTING_ENTRIES_PER_TASK = 20_000
FILES_PER_TASK = 5000
BATCH_BYTES = 16 << 20

_FILE_FIELDS = [("path", pa.string()), ("modified_at", pa.timestamp("us"))]
LISTING_SCHEMA = pa.schema(
    [*_FILE_FIELDS, ("n_bytes", pa.int64()), ("is_folder", pa.bool_())]
)
CONTENTS_SCHEMA = pa.schema([*_FILE_FIELDS, ("content", pa.binary())])

FileHandler = Callable[[Iterable[dict]], Iterator[pa.RecordBatch]]


def to_spark_schema(schema: pa.Schema) -> StructType:
    """Convert the Arrow schema of a task's output batches to a Spark schema."""
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


def iter_column_values(batches: Iterable[pa.RecordBatch], col_name: str) -> Iterator:
    """Yield the values of one column across all batches in a partition."""
    for batch in batches:
        yield from batch[col_name].to_pylist()


def _to_listing_row(path: str, file_info: fs.FileInfo) -> dict:
    return {
        "path": path,
        "modified_at": file_info.mtime_ns // 1000,
        "n_bytes": file_info.size,
        "is_folder": False,
    }


def _entries(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Arrow only lists eagerly, so local folders are streamed with ``os.scandir``."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(folder))


def _walk_subfolders(
    folder: str, budget: int, subfolders: Iterable[str]
) -> Iterator[dict]:
    filesystem, root = resolve_arrow_path(folder)
    queue: deque[str] = deque()
    for prefix in subfolders:
        queue.append(prefix)
        while queue:
            prefix = queue.popleft()
            for entry in _entries(filesystem, f"{root}/{prefix}"):
                budget -= 1
                if entry.is_file:
                    yield _to_listing_row(prefix + entry.base_name, entry)
                elif entry.type == fs.FileType.Directory:
                    queue.append(f"{prefix}{entry.base_name}/")
                while queue and budget <= 0:
                    yield {"path": queue.popleft(), "is_folder": True}


def walk(
    folder: str, budget: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the given subfolders, recursing until ``budget`` entries are seen. Emit unvisited folders as rows.

    Each output batch has at most ``budget`` rows, regardless of how many files a folder contains.
    """
    entries = _walk_subfolders(folder, budget, iter_column_values(batches, "path"))
    while batch := list(islice(entries, budget)):
        yield pa.RecordBatch.from_pylist(batch, LISTING_SCHEMA)


def list_files(
    spark: SparkSession, folder: str, entries_per_task: int = LISTING_ENTRIES_PER_TASK
) -> DataFrame:
    """Return a snapshot of the relative ``path``, ``modified_at`` (UTC) and ``n_bytes`` of all files under a folder.

    Subfolders beyond a task's entry limit are deferred to the next round, so large trees are listed in parallel.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    list_partition = partial(walk, qualify_path(spark, folder), entries_per_task)
    pending_folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    listing = None
    while True:
        entries = checkpoint(
            pending_folders.mapInArrow(list_partition, to_spark_schema(LISTING_SCHEMA))
        )
        listing = entries if listing is None else listing.unionByName(entries)
        pending_folders = entries.where("is_folder")
        if pending_folders.isEmpty():
            return listing.where("NOT is_folder").drop("is_folder")
        pending_folders = pending_folders.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )


def repartition_by_file_count(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Repartition a listing by file count. Sizing by the listing's own bytes would create far too few tasks."""
    n_files = listing.count()
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    return listing.select(path_col).repartition(
        max(1, min(n_files, parallelism), n_files // FILES_PER_TASK), path_col
    )


def _load_files(folder: str, ending: str, paths: Iterable[str]) -> Iterator[dict]:
    filesystem, root = resolve_arrow_path(folder)
    for path in paths:
        file_info = filesystem.get_file_info(f"{root}/{path}")
        if path.endswith(ending):
            with filesystem.open_input_file(file_info.path) as stream:
                content = stream.read()
            yield {**_to_listing_row(path, file_info), "content": content}
        else:
            yield (
                _to_listing_row(path, file_info)
                if file_info.is_file
                else {"path": path}
            )


def _batch_files(files: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, n_bytes = [], 0
    for file in files:
        batch.append(file)
        n_bytes += len(file.get("content", b""))
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, CONTENTS_SCHEMA)
            batch, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, CONTENTS_SCHEMA)


def map_files(
    listing: DataFrame,
    folder: str,
    ending: str,
    handler: FileHandler,
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``handler`` to file records (see ``read_files``), streamed one at a time in the task that reads them."""
    load = partial(_load_files, qualify_path(listing.sparkSession, folder), ending)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return handler(load(iter_column_values(batches, "path")))

    return repartition_by_file_count(listing).mapInArrow(
        process_partition, to_spark_schema(schema)
    )


def read_files(listing: DataFrame, folder: str, ending: str = "") -> DataFrame:
    """Return the ``path``, ``modified_at`` (UTC) and ``content`` of each listed file.

    Files without the suffix ``ending`` are never opened and have null content. They may be gigabytes of raw
    instrument data, or temporary files that have since been deleted.
    """
    return map_files(listing, folder, ending, _batch_files, CONTENTS_SCHEMA)


class FileDelivery:
    """Creates an output folder and lets tasks write files to it atomically.

    Writes are idempotent, so retried or duplicate tasks are safe.
    """

    def __init__(self, qualified_folder: str) -> None:
        self._filesystem, self._root = resolve_arrow_path(qualified_folder)
        self._staging = f"{self._root}/{STAGING_FOLDER}"
        self._filesystem.create_dir(self._staging)

    def holds(self, path: str) -> bool:
        """Return whether a file exists at the relative ``path``."""
        return self._filesystem.get_file_info(f"{self._root}/{path}").is_file

    def deliver(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write the chunks to a staging file, then move it to the relative ``path``."""
        staging_path = f"{self._staging}/{uuid.uuid4().hex}.part"
        target_path = f"{self._root}/{path}"
        try:
            with self._filesystem.open_output_stream(staging_path) as stream:
                for chunk in chunks:
                    stream.write(chunk)
            self._filesystem.create_dir(posixpath.dirname(target_path))
            self._filesystem.move(staging_path, target_path)
        except BaseException:
            with suppress(OSError):
                self._filesystem.delete_file(staging_path)
            raise
