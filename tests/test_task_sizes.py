"""Check that partition size stays bounded as the input grows and that partition count does not affect results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platequant.analytics.revisions import build_result_history
from platequant.plans.grouping import WINDOW_GROUPING
from platequant.plans.plates import (
    MAX_PLATE_ROWS_SETTING,
    TASK_READINGS_SETTING,
    Plates,
)
from platequant.queries import analysis, archive, calibration, methods, patients
from tests.comparison import assert_same_rows

TASK_READINGS = 4000

QUERIES = [
    analysis.mispaired_wells,
    methods.bootstrap_ratio_intervals,
    methods.low_droplet_exclusion_impact,
    calibration.rerun_agreement,
    archive.result_revision_history,
    methods.version_comparison,
    patients.released_result_recall,
    methods.denominator_swap_audit,
    patients.next_result_forecast,
    patients.sustained_deep_response,
    patients.time_to_major_response,
    patients.treatment_milestones,
    patients.patient_response_kinetics,
    patients.patient_trends,
    patients.response_loss_alerts,
    patients.sample_swap_suspects,
    patients.specimen_results,
    methods.repeated_outlier_removal,
]


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_READINGS_SETTING, TASK_READINGS)
    return session


def _max_partition_rows(plates):
    (df,) = (
        part_df for part_df, grouping in plates.parts if grouping is WINDOW_GROUPING
    )
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("n_rows", [50_000, 500_000])
@pytest.mark.parametrize("first_plate_rows", [10, 5000])
def test_partition_size_stays_bounded_as_input_grows(
    small_tasks, n_rows, first_plate_rows
):
    small_tasks.conf.set(MAX_PLATE_ROWS_SETTING, 1000)
    plates = Plates.of(
        small_tasks.range(n_rows).selectExpr(
            f"IF(id < {first_plate_rows}, 0, id div 10) AS plate_id"
        )
    )
    assert plates.rows().count() == n_rows
    assert _max_partition_rows(plates) < 1.5 * TASK_READINGS


def test_snapshots_of_heavily_edited_plate_use_bounded_partitions(
    small_tasks, monkeypatch
):
    n_rows, n_edits = 200, 100
    exprs = (
        "'p' AS plate_id",
        "id AS row_no",
        "'A01' AS well",
        "'S' AS sample",
        "'FAM' AS target",
        "'FAM' AS dye",
    )
    readings_df = small_tasks.range(n_rows).selectExpr(
        *exprs, "double(id) AS conc", "15000L AS droplets"
    )
    changes_df = readings_df.where(f"row_no < {n_edits}").selectExpr(
        "*",
        "row_no AS change_id",
        "cast(timestamp_seconds(row_no) AS timestamp_ntz) AS changed_at",
        "'upsert' AS op",
    )
    partition_sizes = []
    original_plates_of = Plates.of

    def capture_partition_sizes(df):
        partition_sizes.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_plates_of(df)

    monkeypatch.setattr(Plates, "of", capture_partition_sizes)
    build_result_history(readings_df, changes_df)
    assert sum(partition_sizes) == n_rows * (n_edits + 1)
    assert max(partition_sizes) < 1.5 * TASK_READINGS


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_same_rows_with_small_partitions(
    spark, small_tasks, data_dir, monkeypatch, query
):
    expected = query(spark, data_dir).toArrow()
    captured_plates = []
    original_plates_of = Plates.of

    def capture_plates(df):
        captured_plates.append(original_plates_of(df))
        return captured_plates[-1]

    monkeypatch.setattr(Plates, "of", capture_plates)
    assert_same_rows(query(small_tasks, data_dir), expected)
    # Rows are hash-partitioned by plate, so expect some skew with only about 20 plates per partition.
    assert max(map(_max_partition_rows, captured_plates)) < 2 * TASK_READINGS
