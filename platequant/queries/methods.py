"""Queries that evaluate alternative methods, outlier rules and error models on the same plates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platequant.analytics import method_audits, outlier_rules, precision
from platequant.analytics.bootstrap import compute_bootstrap_intervals
from platequant.queries.inputs import corrected_analysis
from platequant.sources.tables import read_table


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare legacy and current results, showing which detections the background correction removes."""
    return method_audits.compare_methods(read_table(spark, data_dir, "readings"))


def denominator_swap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results for which past reports used another sample's reference sum as the denominator."""
    return method_audits.find_denominator_swaps(corrected_analysis(spark, data_dir))


def low_droplet_exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute results with low-droplet wells excluded instead of flagged."""
    return method_audits.compute_low_droplet_exclusion_impact(
        corrected_analysis(spark, data_dir)
    )


def outlier_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wells and samples each outlier threshold would remove, by replicate count."""
    return outlier_rules.sweep_outlier_thresholds(
        corrected_analysis(spark, data_dir).paired
    )


def robust_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier replicates using the median-based rule, which also works for samples of three to five wells."""
    return outlier_rules.find_robust_outliers(
        corrected_analysis(spark, data_dir).paired
    )


def repeated_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well with the iteration of the outlier test that removes it, if any."""
    return outlier_rules.remove_outliers_iteratively(
        corrected_analysis(spark, data_dir).paired
    )


def counting_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's droplet-weighted percent ratio with a 95% Poisson confidence interval."""
    return precision.compute_poisson_intervals(
        corrected_analysis(spark, data_dir).flagged.rows()
    )


def bootstrap_ratio_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's pooled percent ratio with a 95% confidence interval by bootstrapping its wells."""
    return compute_bootstrap_intervals(corrected_analysis(spark, data_dir).flagged)


def replicate_precision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute replicate variability as a function of measured level for each instrument."""
    wells_df = corrected_analysis(spark, data_dir).paired.rows()
    return precision.compute_precision_profile(
        wells_df, read_table(spark, data_dir, "plates")
    )
