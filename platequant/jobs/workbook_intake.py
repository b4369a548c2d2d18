"""Validate exported plate workbooks and ingest their readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platequant.config import DEFAULT_ASSAY
from platequant.jobs.reading_store import ReadingStore, get_plate_keys
from platequant.plans.workspace import cached
from platequant.sources.keyed_table import KeyedTable
from platequant.sources.tables import write_table
from platequant.sources.workbooks import (
    decode_folder,
    decode_workbooks,
    rejected_files,
    workbook_readings,
    workbook_status,
)


def validate_workbooks(
    files: DataFrame, output_folder: str, sheet: str = DEFAULT_ASSAY.sheet
) -> DataFrame:
    """Write and return each file's ``status``. Write invalid workbooks to ``quarantine`` with reason and content."""
    decoded = decode_workbooks(files, sheet)
    with cached(decoded):
        invalid = decoded.where("status NOT IN ('OK', 'IGNORED')").select(
            "path", "status", "reason", "content"
        )
        write_table(invalid, f"{output_folder}/quarantine")
        return write_table(workbook_status(decoded), f"{output_folder}/status")


def scan_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    sheet: str = DEFAULT_ASSAY.sheet,
) -> DataFrame:
    """Write and return the ``readings`` from a folder of workbooks, and list the other files in ``rejected``."""
    decoded = decode_folder(spark, input_folder, sheet)
    with cached(decoded):
        write_table(rejected_files(decoded), f"{output_folder}/rejected")
        return write_table(workbook_readings(decoded), f"{output_folder}/readings")


def load_folder(store: ReadingStore, input_folder: str) -> DataFrame:
    """Recursively decode the files in a folder and load them with ``load_workbooks``."""
    return load_workbooks(
        store, decode_folder(store.spark, input_folder, store.config.sheet)
    )


def load_workbooks(store: ReadingStore, decoded: DataFrame) -> DataFrame:
    """Load decoded plates into the store, replacing each plate's existing rows, and return the rejected files.

    If the store has a summary table, it is refreshed for those plates.
    """
    rejected_table = KeyedTable(
        store.spark,
        f"{store.folder}/rejected_files",
        "path string, status string, reason string",
        keys=["path"],
    )
    readings = workbook_readings(decoded)
    with cached(decoded):
        rejected_table.replace(rejected_files(decoded), keys=decoded)
        store.replace_plates(readings, origin="workbook")
        if store.summary.exists():
            store.refresh_summary(get_plate_keys(readings))
    return rejected_table.read()
