"""Queries for the individual plate analysis steps and the end-to-end jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platequant.analysis import Analysis, analyze_corrected
from platequant.config import DEFAULT_ASSAY, AssayConfig, RunStamp
from platequant.jobs.result_tables import write_result_tables
from platequant.operators import pairing
from platequant.operators.channels import tag_channels
from platequant.operators.pooling import pool_samples, pooled_ratio
from platequant.plans.plates import apply_per_plate
from platequant.plans.workspace import new_folder
from platequant.queries.inputs import corrected_analysis, uncorrected_analysis
from platequant.reports.reader import read_plate_reports, report_cells
from platequant.reports.writer import deliver_reports
from platequant.schemas import ROW_KEY, SAMPLE_KEY
from platequant.sources.tables import read_table, write_table

# Use a fixed timestamp to keep the output deterministic.
REPEATABLE_STAMP = RunStamp(run_time=datetime(2026, 1, 1))


def paired_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair channels by sheet position and return each well's ratio, percent ratio and International Scale value."""
    return corrected_analysis(spark, data_dir).paired.rows()


def flagged_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well with its outlier flag and its sample's mean and two-standard-deviation band."""
    tested_df = corrected_analysis(spark, data_dir).tested.rows()
    return tested_df.select(
        *ROW_KEY,
        "well",
        "sample",
        "pct_ratio",
        "n_replicates",
        "pct_mean",
        "pct_band",
        "is_outlier",
    )


def outlier_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected report's table of outlier wells excluded from pooling."""
    return corrected_analysis(spark, data_dir).outliers


def well_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected report's table of all wells, with outlier and low-droplet flags."""
    return corrected_analysis(spark, data_dir).wells


def rounded_well_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncorrected report's table of all wells, with integer copies and ratios to four decimal places."""
    return uncorrected_analysis(spark, data_dir).wells


def pooled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate non-outlier wells into per-sample sums and ratios, before background correction."""
    pooled_df = pooled_ratio(
        pool_samples(corrected_analysis(spark, data_dir).flagged.rows())
    )
    sum_columns = ("target_sum", "ref_sum", "droplets_sum")
    return pooled_df.select(
        *SAMPLE_KEY,
        "n_kept",
        "first_kept_row",
        *sum_columns,
        "target_mean_all",
        "pooled_pct",
        "pooled_is",
    )


def corrected_summary(
    spark: SparkSession, data_dir: str, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Write the corrected analysis tables and return each sample's background-corrected result."""
    return write_result_tables(
        corrected_analysis(spark, data_dir, config),
        new_folder(spark, "corrected-tables"),
    )


def uncorrected_summary(
    spark: SparkSession, data_dir: str, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Write the uncorrected analysis tables and return each sample's pooled copies and rounded ratio."""
    return write_result_tables(
        uncorrected_analysis(spark, data_dir, config),
        new_folder(spark, "uncorrected-tables"),
    )


def unpaired_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that cannot be paired by well name because they are unnamed, duplicated or unmatched."""
    return apply_per_plate(
        tag_channels(read_table(spark, data_dir, "readings")), pairing.unpaired_readings
    )


def corrected_summary_by_well_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unpaired readings and return the corrected summary with channels paired by well name."""
    write_table(
        unpaired_readings(spark, data_dir), new_folder(spark, "unpaired-readings")
    )
    return analyze_corrected(
        read_table(spark, data_dir, "readings"), pairing="well"
    ).summary


def mispaired_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wells whose target reading is missing or belongs to another well after positional pairing."""
    return apply_per_plate(
        tag_channels(read_table(spark, data_dir, "readings")), pairing.mispaired_wells
    )


def run_provenance(
    spark: SparkSession, data_dir: str, stamp: RunStamp = REPEATABLE_STAMP
) -> DataFrame:
    """Write and return each plate's version, run time, conversion factor, and subtracted and reported background."""
    return write_table(
        corrected_analysis(spark, data_dir).run_metadata(stamp),
        new_folder(spark, "provenance"),
    )


def _write_and_read_cells(
    spark: SparkSession, analysis: Analysis, stamp: RunStamp
) -> DataFrame:
    folder = new_folder(spark, f"{analysis.method}-reports")
    return report_cells(
        read_plate_reports(deliver_reports(analysis, folder, stamp), folder)
    )


def corrected_report_files(
    spark: SparkSession, data_dir: str, stamp: RunStamp = REPEATABLE_STAMP
) -> DataFrame:
    """Write each plate's corrected report and read the files back as one row per non-empty cell."""
    return _write_and_read_cells(spark, corrected_analysis(spark, data_dir), stamp)


def uncorrected_report_files(
    spark: SparkSession, data_dir: str, stamp: RunStamp = REPEATABLE_STAMP
) -> DataFrame:
    """Write each plate's uncorrected report and read the files back as one row per non-empty cell."""
    return _write_and_read_cells(spark, uncorrected_analysis(spark, data_dir), stamp)
