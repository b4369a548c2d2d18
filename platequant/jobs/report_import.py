"""Import an archive of delivered reports into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platequant.plans.workspace import cached
from platequant.reports.layouts import OUTLIERS
from platequant.reports.reader import read_records, reported_results, unrecognised_files
from platequant.sources.tables import write_table


def import_reports(
    spark: SparkSession, archive_folders: list[str], output_folder: str
) -> DataFrame:
    """Parse archived reports into the ``results`` table and return it. List all other files in ``unrecognised``.

    A report's plate ID comes from its path relative to its archive folder. Its layout is detected from its content.
    """
    records = read_records(spark, *archive_folders, last_part=OUTLIERS)
    with cached(records):
        write_table(unrecognised_files(records), f"{output_folder}/unrecognised")
        return write_table(reported_results(records), f"{output_folder}/results")
