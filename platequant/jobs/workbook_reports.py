"""Generate reports from a folder of plate workbooks, persisting progress so that runs can be resumed."""

from __future__ import annotations

import math
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platequant.analysis import ANALYSIS_METHODS, Analysis
from platequant.config import DEFAULT_ASSAY, DEFAULT_STAMP, AssayConfig, RunStamp
from platequant.functions.columns import alias_columns, timestamp_literal
from platequant.jobs.progress import OUTCOME_SCHEMA, ProgressTracker, recording
from platequant.operators.pooling import aggregate_samples
from platequant.plans.workspace import cached, checkpoint
from platequant.reports.layouts import FOOTER
from platequant.reports.names import report_path
from platequant.reports.reader import read_plate_reports
from platequant.reports.writer import LINE_ORDER, report_lines, iter_reports
from platequant.sources.files import FILES_PER_TASK, FileDelivery
from platequant.sources.folders import list_folder
from platequant.sources.hadoop_files import write_files_with_spark, tasks_can_open
from platequant.sources.keyed_table import KeyedTable
from platequant.sources.paths import make_folder, qualify_path
from platequant.sources.workbooks import (
    FILE_EXTENSION,
    decode_listed_files,
    workbook_files,
    workbook_readings,
)

WITHDRAWAL_NOTICE = b"Withdrawn: this plate's workbook no longer gives a report.\n"


@dataclass(frozen=True)
class ReportJob:
    """Writes reports to ``<output_folder>/reports`` and tracks each input file in ``<output_folder>/progress``.

    A file's outcome is REPORTED, EMPTY (its plate has no wells), REJECTED (with a reason) or IGNORED (not a
    workbook). Files are processed in batches called waves. A task records each outcome right after writing the
    report; on a file system that only Spark can access, outcomes are recorded after the whole wave is written. If a
    previously reported file is now empty or rejected, its report is overwritten with a withdrawal notice.

    Attributes:
        method: ``corrected``, which also requires the dye column, or ``uncorrected``.
        stamp: Version label and timestamp for report footers. By default, each wave uses its own run time.
        files_per_wave: Number of decoded workbooks cached at once. Defaults to ``FILES_PER_TASK`` per core.
        saved_times: ``modified_at`` overrides by ``path``, for storage that does not preserve modification times.
    """

    spark: SparkSession
    input_folder: str
    output_folder: str
    method: str = "corrected"
    config: AssayConfig = DEFAULT_ASSAY
    stamp: RunStamp = DEFAULT_STAMP
    files_per_wave: int | None = None
    saved_times: DataFrame | None = None

    @property
    def reports_folder(self) -> str:
        """The output folder for reports."""
        return f"{self.output_folder}/reports"

    @property
    def progress(self) -> ProgressTracker:
        """The tracker that records processed files."""
        return ProgressTracker(self.spark, f"{self.output_folder}/progress")

    @property
    def wave_size(self) -> int:
        """The target number of files per wave."""
        return (
            self.files_per_wave
            or FILES_PER_TASK * self.spark.sparkContext.defaultParallelism
        )

    def rejected(self) -> DataFrame:
        """Return the path and reason for each file that could not be analysed."""
        return (
            self.progress.read()
            .where("outcome IN ('REJECTED', 'IGNORED')")
            .select("path", "reason")
        )

    def report_records(self, last_part: int = FOOTER) -> DataFrame:
        """Read records from the report files of plates whose current outcome is REPORTED."""
        reported = self.progress.read().where("outcome = 'REPORTED'")
        plates = checkpoint(
            reported.selectExpr(
                f"left(path, length(path) - {len(FILE_EXTENSION)}) AS plate_id"
            )
        )
        return read_plate_reports(plates, self.reports_folder, last_part)

    def run(self) -> int:
        """Process every file in the input folder, overwriting existing reports, and return the file count."""
        return self.deliver(list_folder(self.spark, self.input_folder))

    def resume(
        self, modified_before: datetime | None = None, run_no: int | None = None
    ) -> int:
        """Process pending files, optionally only those modified before a UTC cutoff, and return the file count."""
        listing = self.unfinished_files()
        if modified_before is not None:
            listing = self._with_saved_times(listing).where(
                F.col("modified_at") < timestamp_literal(modified_before)
            )
        return self.deliver(listing, run_no)

    def unfinished_files(self) -> DataFrame:
        """List the input files that have no progress record."""
        return list_folder(self.spark, self.input_folder).join(
            self.progress.read(), "path", "left_anti"
        )

    def deliver(
        self,
        listing: DataFrame,
        run_no: int | None = None,
        results: KeyedTable | None = None,
    ) -> int:
        """Write reports for the listed files, optionally store their summary rows, and return the file count.

        Outcomes are recorded under ``run_no``, which defaults to the highest recorded run number plus one.
        """
        make_folder(self.spark, self.reports_folder)
        paths = checkpoint(listing.select("path"))
        n_files = paths.count()
        n_waves = math.ceil(n_files / self.wave_size)
        if n_files and run_no is None:
            run_no = 1 + (self.progress.read().agg(F.max("run_no")).first()[0] or 0)
        for wave in range(n_waves):
            self._deliver_wave(
                paths.where(F.pmod(F.xxhash64("path"), F.lit(n_waves)) == wave),
                run_no,
                results,
            )
        return n_files

    def _deliver_wave(
        self, paths: DataFrame, run_no: int, results: KeyedTable | None
    ) -> None:
        require_dye = self.method == "corrected"
        decoded = decode_listed_files(
            paths, self.input_folder, self.config.sheet, require_dye=require_dye
        ).drop("content")
        with cached(decoded):
            analysis = ANALYSIS_METHODS[self.method](
                workbook_readings(decoded), self.config
            )
            with analysis.flagged.cached():
                # Write results first: a resumed run skips finished files, so it would not backfill their results.
                if results is not None:
                    file_metadata = workbook_files(decoded).select(
                        "path", "plate_id", "modified_at"
                    )
                    plates = self._with_saved_times(file_metadata).dropna()
                    results.replace(analysis.summary.join(plates, "plate_id"), plates)
                commit = (
                    self._finish_in_tasks
                    if tasks_can_open(self.spark, self.output_folder)
                    else self._finish_wave
                )
                commit(
                    report_lines(analysis, self.stamp),
                    _build_file_outcomes(workbook_files(decoded), analysis, run_no),
                )

    def _finish_wave(self, lines: DataFrame, outcomes: DataFrame) -> None:
        plates = outcomes.where("plate_id IS NOT NULL")
        files = plates.selectExpr(
            "plate_id AS name", "outcome.outcome != 'REPORTED' AS only_replaces"
        )
        notices = files.where("only_replaces").select(
            "name", *alias_columns(text=F.lit(WITHDRAWAL_NOTICE.decode().rstrip("\n")))
        )
        output_lines = lines.withColumnRenamed("plate_id", "name").unionByName(
            notices, allowMissingColumns=True
        )
        write_files_with_spark(
            output_lines, LINE_ORDER, files, self.reports_folder, report_path
        )
        outcomes.select("outcome.*").write.mode("append").parquet(
            self.progress.open_journal()
        )

    def _finish_in_tasks(self, lines: DataFrame, outcomes: DataFrame) -> None:
        """Write reports and record progress from executor tasks.

        A file's outcome row has a null ``part``, so it sorts immediately before its report lines.
        """
        lines = lines.withColumn("path", F.concat("plate_id", F.lit(FILE_EXTENSION)))
        combined = lines.unionByName(outcomes, allowMissingColumns=True)
        folders = self.reports_folder, self.progress.open_journal()
        writers = (FileDelivery(qualify_path(self.spark, folder)) for folder in folders)
        ordered = combined.repartition("path").sortWithinPartitions("path", *LINE_ORDER)
        file_counts = ordered.drop(*LINE_ORDER).mapInArrow(
            partial(_commit_files, *writers), "n_files bigint"
        )
        file_counts.write.format("noop").mode("append").save()

    def _with_saved_times(self, files: DataFrame) -> DataFrame:
        if self.saved_times is None:
            return files
        joined = files.join(
            self.saved_times.selectExpr("path", "modified_at AS saved_at"),
            "path",
            "left",
        )
        return joined.withColumn(
            "modified_at", F.coalesce("saved_at", "modified_at")
        ).drop("saved_at")


def _build_file_outcomes(
    files: DataFrame, analysis: Analysis, run_no: int
) -> DataFrame:
    plate_stats = (
        aggregate_samples(analysis.flagged.rows())
        .groupBy("plate_id")
        .agg(
            *alias_columns(
                n_wells="sum(n_wells)",
                n_outliers="sum(n_wells - n_kept)",
                n_samples="count_if(n_kept > 0)",
            )
        )
    )
    outcome = """CASE WHEN status = 'IGNORED' THEN 'IGNORED'
                      WHEN status != 'OK' THEN 'REJECTED'
                      WHEN n_wells IS NULL THEN 'EMPTY'
                      ELSE 'REPORTED' END"""
    return (
        files.join(plate_stats, "plate_id", "left")
        .select(
            "*",
            *alias_columns(
                run_no=f"{run_no:d}L", outcome=outcome, begun_at=f"{time.time_ns()}L"
            ),
        )
        .fillna(0, ["n_wells", "n_outliers", "n_samples"])
        .select("path", "plate_id", F.struct(*OUTCOME_SCHEMA.names).alias("outcome"))
    )


def _commit_files(
    reports: FileDelivery, progress: FileDelivery, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_files = 0
    with recording(progress) as record_outcome:
        for file, chunks in iter_reports(batches, "path"):
            if file["outcome"]["outcome"] == "REPORTED":
                reports.deliver(report_path(file["plate_id"]), chunks)
            elif file["plate_id"] is not None and reports.holds(
                report_path(file["plate_id"])
            ):
                reports.deliver(report_path(file["plate_id"]), [WITHDRAWAL_NOTICE])
            record_outcome(file["outcome"])
            n_files += 1
    yield pa.record_batch({"n_files": [n_files]})
