"""Checkpoints and working folders, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from platequant.sources.tables import write_table

LOCAL_FOLDER_VARIABLE = "PLATEQUANT_LOCAL_DIR"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors and survive executor loss.

    It may be left unset only in local mode, where it defaults to the ``PLATEQUANT_LOCAL_DIR`` environment
    variable, or else to a subdirectory of the Spark warehouse.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = (
            os.environ.get(LOCAL_FOLDER_VARIABLE)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        )
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so that downstream plans and retries see the same rows."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame like ``checkpoint``, but as a table with compression, column pruning and a known size.

    Use this in iterative algorithms. A checkpoint retains its plan's size estimate and every self-join squares it,
    so after about thirty iterations Spark would spend minutes just computing the estimate.
    """
    return write_table(rows, new_folder(rows.sparkSession, "scratch"))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames within a ``with`` block for reuse across several outputs. Lost blocks are recomputed."""
    frames_to_cache = [df for df in frames if not df.is_cached]
    try:
        for df in frames_to_cache:
            # Materialise eagerly; otherwise each branch of a plan that finds the cache empty would recompute it.
            df.persist().count()
        yield
    finally:
        for df in frames_to_cache:
            df.unpersist()
