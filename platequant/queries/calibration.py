"""Queries that validate the assay against calibrators, controls and reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platequant.analytics import calibration, specimens
from platequant.analytics.consensus import compute_calibrator_consensus
from platequant.analytics.reproducibility import estimate_variance_components
from platequant.analytics.run_acceptance import hold_rejected_runs
from platequant.plans.workspace import new_folder
from platequant.queries.inputs import corrected_analysis
from platequant.sources.tables import read_table, read_tables


def conversion_factor_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's yearly International Scale factor from calibrators and compare it with the fixed factor."""
    lookups = read_tables(spark, data_dir, "calibrators", "plates", "instruments")
    return calibration.compute_conversion_factors(
        corrected_analysis(spark, data_dir).summary, *lookups
    )


def calibrator_linearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of measured against assigned calibrator levels for each instrument."""
    summary_df = corrected_analysis(spark, data_dir).summary
    return calibration.fit_linearity(
        summary_df, *read_tables(spark, data_dir, "calibrators", "plates")
    )


def calibrator_robust_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each calibrator's consensus level and dispersion, robust to mispaired or contaminated runs."""
    return compute_calibrator_consensus(
        corrected_analysis(spark, data_dir).summary,
        read_table(spark, data_dir, "calibrators"),
    )


def calibrator_run_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's status under the calibrator acceptance rules, withholding rejected runs' results."""
    lookups = read_tables(spark, data_dir, "calibrators", "plates")
    return hold_rejected_runs(
        corrected_analysis(spark, data_dir).summary,
        *lookups,
        new_folder(spark, "acceptance"),
    )


def network_variance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each calibrator's variance into site, instrument, plate and well components."""
    lookups = read_tables(spark, data_dir, "calibrators", "plates", "instruments")
    return estimate_variance_components(
        corrected_analysis(spark, data_dir).flagged.rows(), *lookups
    )


def instrument_lot_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose calibrator bias into instrument and reagent-lot effects."""
    summary_df = corrected_analysis(spark, data_dir).summary
    return calibration.fit_instrument_lot_effects(
        summary_df, *read_tables(spark, data_dir, "calibrators", "plates")
    )


def limit_of_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reagent lot's detection rate per calibrator level and its limit of detection."""
    summary_df = corrected_analysis(spark, data_dir).summary
    return calibration.compute_limit_of_detection(
        summary_df, *read_tables(spark, data_dir, "calibrators", "plates")
    )


def limit_of_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reagent lot's false-positive rate and limit of blank."""
    return calibration.compute_limit_of_blank(
        *read_tables(spark, data_dir, "readings", "plates")
    )


def rerun_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rerun of a specimen with its previous measurement."""
    summary_df = corrected_analysis(spark, data_dir).summary
    return specimens.compare_reruns(
        summary_df, *read_tables(spark, data_dir, "specimens", "plates")
    )
