"""Queries that validate and maintain the archive of exports and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platequant.analytics.plate_links import find_duplicate_exports
from platequant.analytics.revisions import build_result_history
from platequant.analytics.site_settings import summarize_with_site_settings
from platequant.jobs.backfill import backfill
from platequant.jobs.plate_screening import screen_plates
from platequant.jobs.release import release_results
from platequant.jobs.workbook_intake import validate_workbooks
from platequant.operators import changes
from platequant.plans.workspace import new_folder
from platequant.queries.inputs import create_seeded_store
from platequant.schemas import READING_COLUMNS
from platequant.sources.tables import read_table, read_tables, write_table


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending exports, quarantine invalid ones, and return each export's status and failure reason."""
    workbooks_df = read_table(spark, data_dir, "workbooks")
    # Parsing a workbook costs far more than scanning its bytes, so repartition a small table to use all cores.
    if workbooks_df.rdd.getNumPartitions() < (
        parallelism := spark.sparkContext.defaultParallelism
    ):
        workbooks_df = workbooks_df.repartition(parallelism, "path")
    return validate_workbooks(workbooks_df, new_folder(spark, "workbook-validation"))


def plate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's validation errors and status, and write its readings to a clean or quarantine table."""
    return screen_plates(
        read_table(spark, data_dir, "readings"), new_folder(spark, "plate-screening")
    )


def merge_reading_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a reading store, merge the change log into it, and return the merged rows."""
    store = create_seeded_store(spark, data_dir)
    store.apply_changes(read_table(spark, data_dir, "reading_changes"))
    return store.readings().select(*READING_COLUMNS, "change_id")


def refresh_changed_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the summary, recompute only the plates in the change log, and return their results."""
    store = create_seeded_store(spark, data_dir)
    store.refresh_summary()
    return store.amend(read_table(spark, data_dir, "reading_changes"))


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each changed sheet row, with its validity interval."""
    history_df = changes.reading_history(
        *read_tables(spark, data_dir, "readings", "reading_changes")
    )
    return write_table(history_df, new_folder(spark, "reading-history"))


def result_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each result's revision history from the change log, with validity intervals."""
    history_df = build_result_history(
        *read_tables(spark, data_dir, "readings", "reading_changes")
    )
    return write_table(history_df, new_folder(spark, "result-history"))


def mixed_archive_backfill(
    spark: SparkSession, data_dir: str, months: tuple[str, str] | None = None
) -> DataFrame:
    """Backfill and return corrected results for legacy and current exports, partitioned by month."""
    return backfill(
        *read_tables(spark, data_dir, "readings", "plates"),
        new_folder(spark, "monthly-results"),
        months,
    )


def site_settings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corrected summary using the site's assay settings as of each plate's run time."""
    tables = read_tables(
        spark, data_dir, "readings", "plates", "instruments", "assay_settings"
    )
    return summarize_with_site_settings(*tables).drop("ref_sum")


def archive_to_released_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply changes, ingest new exports, hold unsafe plates, and release or account for every registered specimen."""
    return release_results(spark, data_dir, new_folder(spark, "release"))


def duplicate_plate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates that were exported more than once under different names."""
    return find_duplicate_exports(read_table(spark, data_dir, "readings"))
