"""Track processed files in a journal that tasks append to as they run, so progress survives an interruption."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platequant.sources.files import FileDelivery, to_spark_schema
from platequant.sources.keyed_table import KeyedTable
from platequant.sources.paths import count_files, literal_path, make_folder

COMMIT_INTERVAL_SECONDS = 1.0
MAX_JOURNAL_FILES = 1000

OUTCOME_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("run_no", pa.int64()),
        ("outcome", pa.string()),
        ("reason", pa.string()),
        ("n_wells", pa.int64()),
        ("n_outliers", pa.int64()),
        ("n_samples", pa.int64()),
        ("begun_at", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks the processing outcome of each file. If a file has several, the latest by ``begun_at`` is used.

    Tasks append small Parquet files to a journal. Once it reaches ``journal_files`` files, it is compacted into a
    table, which bounds the number of files to list and open. The journal folder is named after the table's write
    count, so the write that merges a journal also rotates it, and an interruption at any point loses no data.
    """

    spark: SparkSession
    path: str
    journal_files: int = MAX_JOURNAL_FILES

    def read(self) -> DataFrame:
        """Return the latest outcome for each processed file."""
        # Read the journal before the table, so a concurrent compaction causes duplicate reads rather than missed records.
        records = self._journal_records()
        return _get_latest_records(
            records.unionByName(self._table.read()) if self._table.exists() else records
        ).drop("begun_at")

    def open_journal(self) -> str:
        """Return the journal folder for the next tasks, compacting first if full. All earlier tasks must have finished."""
        if count_files(self.spark, self._journal()) >= self.journal_files:
            self._table.replace(_get_latest_records(self._journal_records()))
        return self._journal()

    @property
    def _table(self) -> KeyedTable:
        schema = ", ".join(
            f"{field.name} {field.dataType.simpleString()}"
            for field in to_spark_schema(OUTCOME_SCHEMA)
        )
        return KeyedTable(self.spark, f"{self.path}/table", schema, keys=["path"])

    def _journal(self) -> str:
        folder = f"{self.path}/journals/{self._table.n_writes()}"
        make_folder(self.spark, folder)
        return folder

    def _journal_records(self) -> DataFrame:
        return self.spark.read.schema(to_spark_schema(OUTCOME_SCHEMA)).parquet(
            literal_path(self._journal())
        )


def _get_latest_records(records: DataFrame) -> DataFrame:
    latest = records.groupBy("path").agg(
        F.max_by(F.struct(*OUTCOME_SCHEMA.names), "begun_at").alias("latest")
    )
    return latest.select("latest.*")


@contextmanager
def recording(delivery: FileDelivery) -> Iterator[Callable[[dict], None]]:
    """Yield a function that buffers a task's outcomes. They are flushed every second, and when the task ends or fails."""
    pending: list[dict] = []
    last_flush_at = time.monotonic()

    def flush() -> None:
        nonlocal last_flush_at
        if pending:
            buffer = pa.BufferOutputStream()
            pq.write_table(pa.Table.from_pylist(pending, OUTCOME_SCHEMA), buffer)
            delivery.deliver(f"{uuid.uuid4().hex}.parquet", [buffer.getvalue()])
            pending.clear()
        last_flush_at = time.monotonic()

    def record_outcome(outcome: dict) -> None:
        pending.append(outcome)
        if time.monotonic() - last_flush_at >= COMMIT_INTERVAL_SECONDS:
            flush()

    try:
        yield record_outcome
    finally:
        flush()
