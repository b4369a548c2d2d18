"""Command-line interface. Each subcommand parses its arguments and runs one library job."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from types import ModuleType

from pyspark.sql import SparkSession

from platequant.analysis import ANALYSIS_METHODS
from platequant.config import AssayConfig, RunStamp
from platequant.jobs.backfill import backfill
from platequant.jobs.plate_screening import screen_plates
from platequant.jobs.reading_store import ReadingStore
from platequant.jobs.release import release_results
from platequant.jobs.report_import import import_reports
from platequant.jobs.result_tables import write_result_tables
from platequant.jobs.workbook_intake import load_folder, scan_folder, validate_workbooks
from platequant.jobs.workbook_reports import ReportJob
from platequant.queries import (
    analysis,
    archive,
    calibration,
    methods,
    patients,
    quality,
    streams,
)
from platequant.reports.writer import write_reports
from platequant.session import build_session
from platequant.sources.folders import list_folder, read_listed_files
from platequant.sources.tables import read_table, read_tables, write_table
from platequant.sources.workbooks import FILE_EXTENSION
from platequant.streaming.workbook_watch import RESCAN_INTERVAL_SECONDS, watch_folder


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


_QUERIES = _get_public_functions(
    analysis, archive, calibration, methods, patients, quality, streams
)
_STREAMS = _get_public_functions(streams)

_FOLDER_ARG_HELP = {
    "exports": "folder of .xlsx plate exports, searched with its subfolders",
    "tables": "folder that holds readings.parquet and the other tables",
    "store": "folder of the reading store",
    "output": "folder to write to",
}


def _build_config(args: Namespace) -> AssayConfig:
    return AssayConfig(
        **{field.name: getattr(args, field.name) for field in fields(AssayConfig)}
    )


def _build_run_stamp(args: Namespace) -> RunStamp:
    return RunStamp(args.version_label, args.run_time)


def _build_report_job(spark: SparkSession, args: Namespace) -> ReportJob:
    return ReportJob(
        spark,
        args.exports,
        args.output,
        args.method,
        _build_config(args),
        _build_run_stamp(args),
        args.files_per_wave,
    )


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Write one CSV report per plate workbook."""
    job = _build_report_job(spark, args)
    n_files = job.resume() if args.resume else job.run()
    print(
        f"Handled {n_files} files. Reports are in {job.reports_folder}. Files that could not be used:"
    )
    job.rejected().show(truncate=False)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Watch an export folder and write reports as workbooks arrive."""
    watch_folder(_build_report_job(spark, args), args.every, args.sweep_seconds)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query, resuming from the checkpoint in the output folder."""
    _STREAMS[args.name](spark, args.tables, args.output, args.every)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate every file in an export folder and quarantine the invalid ones."""
    files = read_listed_files(
        list_folder(spark, args.exports), args.exports, FILE_EXTENSION
    )
    validate_workbooks(files, args.output, args.sheet).groupBy("status").count().show()


def _scan(spark: SparkSession, args: Namespace) -> None:
    """Ingest an export folder into a readings table."""
    scan_folder(spark, args.exports, args.output, args.sheet)


def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Analyse stored readings and write the summary, outlier, well and provenance tables, plus reports."""
    results = ANALYSIS_METHODS[args.method](
        read_table(spark, args.tables, "readings"),
        _build_config(args),
        pairing=args.pairing,
    )
    stamp = _build_run_stamp(args).at_run_time()
    with results.flagged.cached():
        write_result_tables(results, args.output)
        write_table(results.run_metadata(stamp), f"{args.output}/provenance")
        write_reports(results, f"{args.output}/reports", stamp)


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Split stored plates into clean and quarantine tables."""
    findings = screen_plates(
        read_table(spark, args.tables, "readings"), args.output, _build_config(args)
    )
    findings.groupBy("status").count().show()


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Initialize a reading store and its summary from a readings table."""
    store = ReadingStore(spark, args.store, _build_config(args))
    store.seed(read_table(spark, args.tables, "readings"), with_summary=True)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load an export folder into a reading store, replacing whole plates."""
    load_folder(
        ReadingStore(spark, args.store, _build_config(args)), args.exports
    ).show(truncate=False)


def _amend(spark: SparkSession, args: Namespace) -> None:
    """Apply the change log to a reading store and write the list of results to reissue."""
    store = ReadingStore(spark, args.store, _build_config(args))
    write_table(
        store.amend(read_table(spark, args.tables, "reading_changes")), args.output
    )


def _release(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a reading store from the source tables and compute each specimen's release state."""
    release_results(spark, args.tables, args.store, _build_config(args)).groupBy(
        "state"
    ).count().show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a reading store so that reads no longer merge incremental changes."""
    ReadingStore(spark, args.store).compact()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a results table, partitioned by month, from legacy and current exports."""
    backfill(
        *read_tables(spark, args.tables, "readings", "plates"),
        args.output,
        args.months,
        _build_config(args),
    )


def _import_reports(spark: SparkSession, args: Namespace) -> None:
    """Import folders of delivered reports into a table."""
    import_reports(spark, args.archives, args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and show or write its result."""
    result = _QUERIES[args.name](spark, args.tables)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(truncate=False)


def _parser() -> ArgumentParser:
    assay_options = ArgumentParser(add_help=False)
    for field in fields(AssayConfig):
        option = f"--{field.name.replace('_', '-')}"
        assay_options.add_argument(
            option,
            type=type(field.default),
            default=field.default,
            help="default: %(default)s",
        )

    report_options = ArgumentParser(add_help=False)
    report_options.add_argument(
        "--method", choices=list(ANALYSIS_METHODS), default="corrected"
    )
    report_options.add_argument(
        "--version-label", help="printed in the footer instead of the method's own"
    )
    report_options.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="printed in the footer instead of the time now",
    )

    batch_options = ArgumentParser(add_help=False)
    batch_options.add_argument(
        "--files-per-wave", type=int, help="how many workbooks to hold decoded at once"
    )

    parser = ArgumentParser(
        prog="platequant",
        description="Analyse two-channel droplet assay plates on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        folder_args: Sequence[str],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for folder_arg in folder_args:
            subparser.add_argument(folder_arg, help=_FOLDER_ARG_HELP[folder_arg])
        return subparser

    add_command(
        "reports",
        _reports,
        ["exports", "output"],
        assay_options,
        report_options,
        batch_options,
    ).add_argument(
        "--resume",
        action="store_true",
        help="skip the files that an earlier run finished",
    )
    watch_parser = add_command(
        "watch",
        _watch,
        ["exports", "output"],
        assay_options,
        report_options,
        batch_options,
    )
    watch_parser.add_argument("--every", default="1 minute")
    watch_parser.add_argument(
        "--sweep-seconds",
        type=float,
        default=RESCAN_INTERVAL_SECONDS,
        help="how often to look for hidden files",
    )
    add_command("validate", _validate, ["exports", "output"], assay_options)
    add_command("scan", _scan, ["exports", "output"], assay_options)
    add_command(
        "analyze", _analyze, ["tables", "output"], assay_options, report_options
    ).add_argument("--pairing", choices=["position", "well"], default="position")
    add_command("screen", _screen, ["tables", "output"], assay_options)
    add_command("seed", _seed, ["tables", "store"], assay_options)
    add_command("load", _load, ["exports", "store"], assay_options)
    add_command("amend", _amend, ["tables", "store", "output"], assay_options)
    add_command("release", _release, ["tables", "store"], assay_options)
    add_command("compact", _compact, ["store"])
    add_command(
        "backfill", _backfill, ["tables", "output"], assay_options
    ).add_argument(
        "--months",
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="such as 2024-01 2024-06; default: all",
    )
    add_command("import-reports", _import_reports, ["output"]).add_argument(
        "archives", nargs="+", help="report folders"
    )
    query_parser = add_command("query", _query, ["tables"])
    query_parser.add_argument(
        "name", choices=sorted(_QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--output",
        help="write the result here as Parquet instead of showing its first rows",
    )
    follow_parser = add_command("follow", _follow, ["tables", "output"])
    follow_parser.add_argument(
        "name", choices=sorted(_STREAMS), metavar="name", help="one of: %(choices)s"
    )
    follow_parser.add_argument(
        "--every",
        help="such as '5 minutes'; without it, handle what has arrived and end",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _parser().parse_args(argv)
    args.run(build_session(), args)
