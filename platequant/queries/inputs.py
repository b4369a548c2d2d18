"""Common inputs shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platequant.analysis import (
    CorrectedAnalysis,
    UncorrectedAnalysis,
    analyze_corrected,
    analyze_uncorrected,
)
from platequant.analytics.specimens import get_released_results
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.jobs.reading_store import ReadingStore
from platequant.plans.workspace import new_folder
from platequant.sources.tables import read_table, read_tables


def corrected_analysis(
    spark: SparkSession, data_dir: str, config: AssayConfig = DEFAULT_ASSAY
) -> CorrectedAnalysis:
    """Apply the current, background-corrected method to all stored readings."""
    return analyze_corrected(read_table(spark, data_dir, "readings"), config)


def uncorrected_analysis(
    spark: SparkSession, data_dir: str, config: AssayConfig = DEFAULT_ASSAY
) -> UncorrectedAnalysis:
    """Apply the legacy, uncorrected method to all stored readings."""
    return analyze_uncorrected(read_table(spark, data_dir, "readings"), config)


def released(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one released result per registered specimen."""
    summary_df = corrected_analysis(spark, data_dir).summary
    return get_released_results(
        summary_df, *read_tables(spark, data_dir, "specimens", "plates")
    )


def create_seeded_store(spark: SparkSession, data_dir: str) -> ReadingStore:
    """Create a reading store seeded from the readings table."""
    store = ReadingStore(spark, new_folder(spark, "reading-store"))
    store.seed(read_table(spark, data_dir, "readings"))
    return store
