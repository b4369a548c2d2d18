"""Watch an export folder and write each plate's report as soon as its workbook arrives."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.jobs.workbook_reports import ReportJob
from platequant.schemas import CORRECTED_SUMMARY_SCHEMA, UNCORRECTED_SUMMARY_SCHEMA
from platequant.sources.keyed_table import KeyedTable
from platequant.sources.paths import literal_path, qualify_path
from platequant.sources.tables import file_stream_options
from platequant.streaming.runner import start_stream

RESCAN_INTERVAL_SECONDS = 600

_SUMMARY_SCHEMAS = {
    "corrected": CORRECTED_SUMMARY_SCHEMA,
    "uncorrected": UNCORRECTED_SUMMARY_SCHEMA,
}
_SKIPPED_BY_STREAM_FILTER = "n_bytes = 0 OR path RLIKE '(^|/)[._]'"


def results_table(job: ReportJob) -> KeyedTable:
    """Return the table of summary rows for all plates reported by the watcher, with each file's modification time."""
    return KeyedTable(
        job.spark,
        f"{job.output_folder}/results",
        f"{_SUMMARY_SCHEMAS[job.method]}, modified_at timestamp_ntz",
    )


def watch_folder(
    job: ReportJob,
    every: str | None = None,
    sweep_seconds: float = RESCAN_INTERVAL_SECONDS,
) -> None:
    """Run the job on each micro-batch of new files until all are processed or, with a trigger interval, until stopped.

    Files should be moved into the folder atomically, not written in place. Spark's file source skips empty files
    and names that start with ``_`` or ``.``, so the folder is rescanned for those periodically and at the end.
    """
    root = qualify_path(job.spark, job.input_folder)
    new_files = (
        job.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup="true", **file_stream_options(job.wave_size))
        .load(literal_path(root))
        .select(F.substr("path", F.lit(len(root) + 2)).alias("path"))
    )
    write_lock = Lock()

    def process_files(files: DataFrame, run_no: int | None = None) -> None:
        with write_lock:
            job.deliver(files, run_no, results_table(job))

    query = start_stream(
        new_files,
        lambda batch_df, batch_id: process_files(batch_df, batch_id + 1),
        job.output_folder,
        every,
    )
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(sweep_seconds)
            process_files(job.unfinished_files().where(_SKIPPED_BY_STREAM_FILTER))
    finally:
        query.stop()
