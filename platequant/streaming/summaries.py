"""Incrementally update the corrected summary as late readings and edits arrive.

One row can shift the pairing of a whole plate, so every plate affected by a micro-batch is recomputed from
the stored readings, using the same code as a batch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from platequant.jobs.reading_store import ReadingStore
from platequant.streaming.runner import start_stream


def start_readings_stream(
    readings: DataFrame, store: ReadingStore, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of readings into the store, refreshing its summary after each micro-batch."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store.refresh_summary(store.add_readings(batch_df))

    return start_stream(
        readings, process_batch, f"{store.folder}/reading_stream", every
    )


def start_changes_stream(
    changes: DataFrame, store: ReadingStore, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of changes to the store, refreshing its summary after each micro-batch."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store.refresh_summary(store.apply_changes(batch_df))

    return start_stream(changes, process_batch, f"{store.folder}/change_stream", every)
