"""Quality control queries for wells, plates and instruments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platequant.analytics import contamination, instrument_health, plate_quality
from platequant.models.plate_anomalies import anomaly_scores
from platequant.models.well_rejection import train_and_score
from platequant.plans.workspace import new_folder
from platequant.queries.inputs import corrected_analysis
from platequant.sources.tables import read_table, read_tables


def plate_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of quality metrics per plate for sign-off."""
    return plate_quality.build_scorecard(corrected_analysis(spark, data_dir))


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outlier and low-droplet rates by site, instrument and month, with subtotals."""
    analysis = corrected_analysis(spark, data_dir)
    return plate_quality.build_quality_rollup(
        analysis, *read_tables(spark, data_dir, "plates", "instruments")
    )


def worst_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten plates per site and year with the highest proportion of flagged wells."""
    analysis = corrected_analysis(spark, data_dir)
    return plate_quality.find_worst_plates(
        analysis, *read_tables(spark, data_dir, "plates", "instruments")
    )


def well_position_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute droplet yield across the 96 well positions of each instrument."""
    return instrument_health.compute_position_effects(
        *read_tables(spark, data_dir, "readings", "plates")
    )


def approx_well_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of droplet counts and concentrations per instrument."""
    return instrument_health.compute_approx_quantiles(
        *read_tables(spark, data_dir, "readings", "plates")
    )


def background_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plate's control background with the previous twenty plates on the same instrument."""
    return contamination.build_control_chart(
        *read_tables(spark, data_dir, "readings", "plates")
    )


def contamination_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of consecutive plates on the same instrument whose blanks show target signal."""
    return contamination.find_contamination_episodes(
        *read_tables(spark, data_dir, "readings", "plates")
    )


def neighbour_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find controls and blanks with target signal that are adjacent to a strongly positive well."""
    return contamination.detect_neighbour_carryover(
        read_table(spark, data_dir, "readings")
    )


def plate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each instrument's plates by their deviation from that instrument's baseline."""
    return anomaly_scores(*read_tables(spark, data_dir, "readings", "plates"))


def well_rejection_model(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Predict each well's rejection probability using a model trained on earlier technician reviews."""
    readings_df, reviews_df = read_tables(spark, data_dir, "readings", "well_reviews")
    return train_and_score(
        readings_df, reviews_df, train_before, new_folder(spark, "well-rejection")
    )
