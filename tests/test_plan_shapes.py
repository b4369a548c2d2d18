"""Test the physical plan properties that keep the core analysis efficient on large inputs."""

from __future__ import annotations

import pytest

from platequant import analyze_corrected, analyze_uncorrected, read_table
from platequant.queries import analysis, methods, quality


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("analyze", "channel", "unread"),
    [(analyze_corrected, "dye", "target:"), (analyze_uncorrected, "target", "dye:")],
)
def test_summary_uses_one_pruned_scan_and_one_shuffle(
    spark, data_dir, plan_of, analyze, channel, unread
):
    plan = plan_of(analyze(read_table(spark, data_dir, "readings")).summary)
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 1)
    assert f"PushedFilters: [In({channel}, [FAM,HEX])]" in plan
    assert not any(
        token in plan for token in (unread, "well:", "read_at:", "Python", "Join")
    )


@pytest.mark.parametrize(
    "query",
    [
        analysis.well_table,
        analysis.mispaired_wells,
        analysis.unpaired_readings,
        methods.denominator_swap_audit,
        methods.low_droplet_exclusion_impact,
        methods.robust_outlier_flags,
        methods.counting_error_intervals,
        methods.bootstrap_ratio_intervals,
        quality.plate_quality_scorecard,
        quality.neighbour_carryover,
    ],
)
def test_per_plate_queries_shuffle_once(spark, data_dir, plan_of, query):
    assert plan_of(query(spark, data_dir)).count(") Exchange") == 1


def test_worst_plates_applies_window_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(quality.worst_plates(spark, data_dir))
