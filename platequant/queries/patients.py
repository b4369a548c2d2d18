"""Specimen-level and patient-level queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platequant.analytics import patients, specimens
from platequant.analytics.kinetics import fit_response_kinetics
from platequant.analytics.plate_links import find_plate_components
from platequant.analytics.recall import audit_results, build_recall_list
from platequant.models.forecast import train_and_forecast
from platequant.models.sample_swaps import find_suspected_swaps
from platequant.plans.workspace import new_folder
from platequant.queries.inputs import corrected_analysis, released
from platequant.sources.tables import read_tables, write_table


def specimen_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one result per registered specimen, from its latest usable run, with its response level."""
    return write_table(released(spark, data_dir), new_folder(spark, "released-results"))


def released_result_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return released results flagged by the audit, each with an action: retest, amend or confirm."""
    audited_df = audit_results(
        *read_tables(spark, data_dir, "readings", "calibrators", "plates")
    )
    recalls_df = build_recall_list(
        audited_df, *read_tables(spark, data_dir, "specimens", "plates")
    )
    return write_table(recalls_df, new_folder(spark, "recall-list"))


def rerun_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List registered specimens that were run but still have no usable result, with the reason."""
    analysis = corrected_analysis(spark, data_dir)
    return specimens.build_rerun_worklist(
        analysis, *read_tables(spark, data_dir, "specimens", "plates")
    )


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute specimen turnaround time to the first usable run, by site and month."""
    lookups = read_tables(spark, data_dir, "specimens", "plates", "instruments")
    return specimens.compute_turnaround_times(
        corrected_analysis(spark, data_dir).summary, *lookups
    )


def specimen_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find specimens that were never run and sample names on plates that are misspelt or unknown."""
    return specimens.reconcile_sample_names(
        *read_tables(spark, data_dir, "readings", "specimens", "calibrators")
    )


def linked_plate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of plates linked by shared specimens, to scope a recall after a mix-up."""
    return find_plate_components(*read_tables(spark, data_dir, "readings", "specimens"))


def approx_patients_tested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of specimens and patients tested per site, by month and overall."""
    tables = read_tables(
        spark, data_dir, "readings", "specimens", "plates", "instruments"
    )
    return specimens.estimate_patients_tested(*tables)


def patient_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's results over time, compared with the previous result and the prior minimum."""
    return patients.compute_trends(released(spark, data_dir))


def response_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loss of major molecular response and flag whether the next result confirms it."""
    return patients.find_response_losses(released(spark, data_dir))


def sustained_deep_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ongoing deep molecular responses and flag those sustained long enough to consider stopping treatment."""
    return patients.find_sustained_responses(released(spark, data_dir))


def treatment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each patient's results at 3, 6 and 12 months against treatment targets, and report missed tests."""
    return patients.grade_milestones(released(spark, data_dir))


def time_to_major_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative proportion of each yearly cohort that has reached a major response, by day."""
    return patients.estimate_time_to_response(released(spark, data_dir))


def patient_response_kinetics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each patient's early and late response rates and the breakpoint day between the two phases."""
    return fit_response_kinetics(released(spark, data_dir))


def next_result_forecast(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return actual and forecast follow-up results from ``start`` onward, using a model trained on earlier results."""
    return train_and_forecast(
        released(spark, data_dir), start, new_folder(spark, "forecast")
    )


def sample_swap_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of specimens on the same plate whose results fit their patients far better when swapped."""
    return find_suspected_swaps(released(spark, data_dir))
