"""Every query that SQL can state gives the same rows as DuckDB, on the sample tables and on very odd ones."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from platequant.queries import (
    analysis,
    archive,
    calibration,
    methods,
    patients,
    quality,
    streams,
)
from platequant.queries.sql import load_sql
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import write_edge_case_tables

_SAME_NAME_QUERIES = [
    analysis.paired_wells,
    analysis.flagged_wells,
    analysis.outlier_table,
    analysis.well_table,
    analysis.rounded_well_table,
    analysis.pooled_samples,
    analysis.corrected_summary,
    analysis.uncorrected_summary,
    analysis.unpaired_readings,
    analysis.corrected_summary_by_well_name,
    analysis.mispaired_wells,
    analysis.run_provenance,
    archive.plate_validation,
    archive.reading_history,
    archive.result_revision_history,
    archive.site_settings_summary,
    archive.duplicate_plate_exports,
    calibration.conversion_factor_estimate,
    calibration.calibrator_linearity,
    calibration.calibrator_run_acceptance,
    calibration.limit_of_detection,
    calibration.limit_of_blank,
    calibration.rerun_agreement,
    methods.version_comparison,
    methods.denominator_swap_audit,
    methods.low_droplet_exclusion_impact,
    methods.outlier_threshold_sweep,
    methods.robust_outlier_flags,
    methods.repeated_outlier_removal,
    methods.counting_error_intervals,
    methods.replicate_precision_profile,
    quality.plate_quality_scorecard,
    quality.quality_rollup,
    quality.worst_plates,
    quality.well_position_effects,
    quality.background_control_chart,
    quality.contamination_episodes,
    quality.neighbour_carryover,
    patients.specimen_results,
    patients.released_result_recall,
    patients.rerun_worklist,
    patients.turnaround_times,
    patients.specimen_reconciliation,
    patients.linked_plate_groups,
    patients.patient_trends,
    patients.response_loss_alerts,
    patients.sustained_deep_response,
    patients.treatment_milestones,
    patients.time_to_major_response,
]

SQL_NAMES_BY_QUERY = {query: query.__name__ for query in _SAME_NAME_QUERIES} | {
    analysis.corrected_report_files: "corrected_report_cells",
    analysis.uncorrected_report_files: "uncorrected_report_cells",
    archive.merge_reading_changes: "merged_readings",
    archive.refresh_changed_plates: "results_to_reissue",
    archive.mixed_archive_backfill: "monthly_results",
    streams.stream_corrected_summary: "corrected_summary",
    streams.stream_amended_summary: "amended_summary",
    streams.stream_channel_pairing: "matched_wells",
    streams.stream_low_droplet_windows: "low_droplet_windows",
    streams.stream_background_drift: "background_drift",
}


@pytest.fixture(scope="module", params=["sample tables", "odd tables"])
def results(request, spark, cramped, data_dir, tmp_path_factory):
    """Yield the table folder and a future for each selected query. These small jobs finish faster concurrently."""
    if request.param == "sample tables":
        session, folder = spark, data_dir
    else:
        session, folder = cramped, write_edge_case_tables(
            tmp_path_factory.mktemp("odd")
        )
    tests = (item for item in request.session.items if item.path == request.path)
    selected = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(5)
    yield folder, {
        query: pool.submit(lambda query: query(session, folder).toArrow(), query)
        for query in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_NAMES_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, query):
    folder, futures = results
    expected = run_sql(load_sql(SQL_NAMES_BY_QUERY[query]), folder)
    assert expected.num_rows > 0
    assert_same_rows(futures[query].result(), expected)
