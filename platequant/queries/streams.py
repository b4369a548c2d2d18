"""Streaming jobs that use a table's files as their source.

Each job stores its tables and checkpoints in ``folder`` (a new one by default) and resumes when given the same folder.
It returns its output table once all files are processed, or keeps running if ``every`` sets a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platequant.jobs.reading_store import ReadingStore
from platequant.plans.workspace import new_folder
from platequant.sources.tables import read_table, stream_table
from platequant.streaming.monitors import (
    BackgroundMonitor,
    LowDropletMonitor,
    WellMonitor,
)
from platequant.streaming.summaries import start_changes_stream, start_readings_stream


def stream_corrected_summary(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the corrected summary from the readings stream."""
    store = ReadingStore(spark, folder or new_folder(spark, "streamed-summary"))
    start_readings_stream(
        stream_table(spark, data_dir, "readings"), store, every
    ).awaitTermination()
    return store.summary.read()


def stream_amended_summary(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply the change stream to the stored readings and keep the corrected summary in sync."""
    store = ReadingStore(spark, folder or new_folder(spark, "amended-summary"))
    store.seed(read_table(spark, data_dir, "readings"), with_summary=True)
    start_changes_stream(
        stream_table(spark, data_dir, "reading_changes"), store, every
    ).awaitTermination()
    return store.summary.read()


def stream_channel_pairing(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Pair each well's two channel readings as they arrive, and include wells that remain unmatched."""
    monitor = WellMonitor(spark, folder or new_folder(spark, "well-monitor"))
    monitor.start(stream_table(spark, data_dir, "readings"), every).awaitTermination()
    return monitor.table.read()


def stream_low_droplet_windows(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute each instrument's proportion of low-droplet wells over sliding event-time windows."""
    monitor = LowDropletMonitor(
        spark, folder or new_folder(spark, "low-droplet-monitor")
    )
    plates_df = read_table(spark, data_dir, "plates")
    monitor.start(
        stream_table(spark, data_dir, "readings"), plates_df, every
    ).awaitTermination()
    return monitor.table.read()


def stream_background_drift(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each instrument's smoothed control background to detect gradual contamination."""
    monitor = BackgroundMonitor(
        spark, folder or new_folder(spark, "background-monitor")
    )
    plates_df = read_table(spark, data_dir, "plates")
    monitor.start(
        stream_table(spark, data_dir, "readings"), plates_df, every
    ).awaitTermination()
    return monitor.table.read()
