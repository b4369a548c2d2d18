"""Write named files to any file system that Spark supports, using the session's configuration and credentials.

Python tasks access storage through Arrow, which supports only a few file systems and ignores Spark's configuration.
This module uses Spark's writer instead. That writer cannot set file names, so the driver renames each file, as it
would when committing any partitioned write. The driver never reads the content or holds all the names in memory.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from platequant.plans.workspace import checkpoint
from platequant.sources.files import FILES_PER_TASK, STAGING_FOLDER
from platequant.sources.paths import resolve_hadoop_path, qualify_path

ARROW_SCHEMES_SETTING = "spark.platequant.arrowSchemes"
_MAX_CONCURRENT_RENAMES = 16


def tasks_can_open(spark: SparkSession, path: str) -> bool:
    """Return whether Python tasks can open the path directly, based on the configured schemes (default ``file``)."""
    schemes = spark.conf.get(ARROW_SCHEMES_SETTING, "file").replace(",", " ").split()
    return qualify_path(spark, path).partition(":")[0] in schemes


def write_files_with_spark(
    lines: DataFrame,
    order_cols: Sequence[str],
    manifest: DataFrame,
    folder: str,
    name_to_path: Callable[[str], str],
) -> None:
    """Atomically write the ``text`` lines of each ``name`` to the relative path ``name_to_path(name)``.

    ``manifest`` has one row per ``name``. A file flagged ``only_replaces`` is published only if its target exists.
    """
    spark = lines.sparkSession
    partition_key = F.sha2("name", 256).alias("key")
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = qualify_path(spark, folder)
    to_hadoop_path = hadoop.Path
    rename = hadoop.FileUtil.rename
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    staging_dir = f"{root}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
    filesystem, _ = resolve_hadoop_path(spark, root)

    def publish(file: Row) -> None:
        target_path = to_hadoop_path(f"{root}/{name_to_path(file.name)}")
        if not file.only_replaces or filesystem.exists(target_path):
            (staged_file,) = filesystem.listStatus(
                to_hadoop_path(f"{staging_dir}/key={file.key}")
            )
            filesystem.mkdirs(target_path.getParent())
            rename(filesystem, staged_file.getPath(), target_path, rename_options)

    sorted_lines = (
        lines.select("*", partition_key)
        .repartition("key")
        .sortWithinPartitions("key", *order_cols)
        .select("key", "text")
    )
    # The staging folder has no readers, so tasks can commit their own files instead of leaving it to the driver.
    write_options = {
        "mapreduce.fileoutputcommitter.algorithm.version": 2,
        "maxRecordsPerFile": 0,
        "compression": "none",
    }
    try:
        sorted_lines.write.options(**write_options).partitionBy("key").text(staging_dir)
        keyed_manifest = checkpoint(
            manifest.select("name", "only_replaces", partition_key)
        )
        pending_files = keyed_manifest.repartition(
            max(1, math.ceil(keyed_manifest.count() / FILES_PER_TASK)), "key"
        ).toLocalIterator()
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            while batch := list(islice(pending_files, FILES_PER_TASK)):
                list(pool.map(publish, batch))
    finally:
        filesystem.delete(to_hadoop_path(staging_dir), True)
