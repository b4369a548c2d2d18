"""Hand-calculated test cases for boundary values and tie-breaking in the analytics."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pytest import approx

from platequant.analytics import patients
from platequant.analytics.calibration import compute_limit_of_detection
from platequant.analytics.recall import audit_results, build_recall_list
from platequant.analytics.revisions import build_result_history, get_results_as_of
from platequant.analytics.run_acceptance import evaluate_runs
from platequant.analytics.site_settings import get_effective_settings
from platequant.analytics.specimens import (
    get_released_results,
    compare_reruns,
    classify_response_level,
)
from platequant.jobs.release import release_results
from platequant.operators.channels import tag_channels
from platequant.operators.pairing import unpaired_readings
from platequant.queries.methods import repeated_outlier_removal
from tests.builders import (
    CONTROL_WELLS,
    Reading,
    make_plate_export,
    frame,
    make_plate,
    values,
    write_rows,
)

START = datetime(2023, 1, 1)
SUMMARY_SCHEMA = (
    "plate_id string, sample string, corr_pct_is double, ref_sum double, status string"
)
RELEASED = "sample string, patient_id bigint, collected_at timestamp_ntz, pct_is double"


def _day(offset):
    return START + timedelta(days=offset)


def _make_summary(spark, results):
    return frame(spark, [(*result, 1.0, "OK") for result in results], SUMMARY_SCHEMA)


def _make_run_log(day_by_plate, lot=None):
    return [
        (plate_id, 1, _day(day), lot, None, None)
        for plate_id, day in day_by_plate.items()
    ]


def _make_patient_histories(spark, **histories):
    rows = [
        (f"{name}-{visit}", patient_id, _day(day), pct_is)
        for patient_id, (name, history) in enumerate(histories.items())
        for visit, (day, pct_is) in enumerate(history)
    ]
    return frame(spark, rows, RELEASED)


def test_response_level_upper_bounds_are_inclusive(spark):
    bounds = [0.0, 0.0032, 0.01, 0.1, 1.0, 10.0]
    pct_df = frame(
        spark,
        [(value,) for bound in bounds for value in (bound, math.nextafter(bound, 99))],
        "pct double",
    )
    levels = [
        level
        for _, level in values(
            pct_df.withColumn("level", classify_response_level("pct")), "pct", "level"
        )
    ]
    assert (
        levels == "UNDETECTED MR4.5 MR4.5 MR4 MR4 MR3 MR3 MR2 MR2 MR1 MR1 NONE".split()
    )


def test_run_order_breaks_ties_by_plate_id_and_sorts_unlogged_runs_first(spark):
    summary_df = _make_summary(
        spark,
        [("b", "S", 4.0), ("a", "S", 2.0), ("z", "S", 0.0), ("a", "unregistered", 1.0)],
    )
    lookup_dfs = frame(spark, [("S", 1, START, None)], "specimens"), frame(
        spark, _make_run_log({"a": 5, "b": 5}), "plates"
    )
    assert values(
        get_released_results(summary_df, *lookup_dfs), "plate_id", "n_results", "pct_is"
    ) == [("b", 3, 4.0)]
    reruns = values(
        compare_reruns(summary_df, *lookup_dfs),
        "plate_id",
        "previous_plate_id",
        "fold_change",
        "same_call",
    )
    assert reruns == [("a", "z", None, False), ("b", "a", 2.0, True)]


def test_setting_start_time_is_inclusive_and_highest_id_breaks_ties(spark):
    settings = [
        (setting_id, "lab", _day(day), None, None, None, None)
        for setting_id, day in [(7, 10), (3, 10), (1, 20)]
    ]
    plates_df = frame(
        spark,
        _make_run_log({"before": 9, "at": 10, "between": 19, "later": 20}),
        "plates",
    )
    instruments_df = frame(spark, [(1, "lab", None)], "instruments")
    effective_df = get_effective_settings(
        plates_df, instruments_df, frame(spark, settings, "assay_settings")
    )
    assert dict(values(effective_df, "plate_id", "setting_id")) == {
        "before": None,
        "at": 7,
        "between": 7,
        "later": 1,
    }


def test_censored_patient_is_at_risk_only_through_last_follow_up(spark):
    released_df = _make_patient_histories(
        spark,
        quick=[(0, 50.0), (100, 0.1)],
        lost=[(0, 50.0), (100, 0.11)],
        slow=[(0, 50.0), (200, 0.01)],
        never=[(0, 50.0), (300, 5.0)],
        already=[(0, 0.1), (50, 0.0)],
    )
    curve = values(
        patients.estimate_time_to_response(released_df),
        "day_no",
        "n_at_risk",
        "n_censored",
        "share_responded",
    )
    assert curve == [(100, 4, 1, 0.25), (200, 2, 0, 0.625), (300, 1, 1, 0.625)]


def test_response_loss_is_confirmed_only_by_next_result(spark):
    levels = [5.0, 0.1, 0.11, 0.1, 0.05, 0.2, 0.3, 0.0, 1.0]
    losses_df = patients.find_response_losses(
        _make_patient_histories(spark, p=enumerate(levels))
    )
    assert values(losses_df, "sample", "n_in_response", "state") == [
        ("p-2", 1, "TRANSIENT"),
        ("p-5", 2, "CONFIRMED"),
        ("p-8", 1, "PENDING"),
    ]


def test_long_gap_or_high_result_resets_sustained_deep_response(spark):
    released_df = _make_patient_histories(
        spark,
        held=[(day, 0.01) for day in (0, 270, 540, 730)],
        a_day_short=[(day, 0.0) for day in (0, 270, 540, 729)],
        gap=[(day, 0.0) for day in (0, 271, 540, 730)],
        rose=[(0, 0.0), (200, 0.011), (400, 0.0), (600, 0.0), (800, 0.0)],
        now_high=[(0, 0.0), (100, 0.011)],
    )
    response_periods = values(
        patients.find_sustained_responses(released_df),
        "patient_id",
        "n_results",
        "days_held",
        "is_sustained",
    )
    assert response_periods == [
        (0, 4, 730, True),
        (1, 4, 729, False),
        (2, 3, 459, False),
        (3, 3, 400, False),
    ]


def test_detection_limit_requires_minimum_result_count_and_hit_rate(spark):
    def compute_limit(**counts_by_calibrator):
        results = [
            (str(n), name, float(n < n_hits))
            for name, (n_hits, n_runs) in counts_by_calibrator.items()
            for n in range(n_runs)
        ]
        calibrators_df = frame(spark, [("high", 1.0), ("low", 0.01)], "calibrators")
        plates_df = frame(
            spark, _make_run_log({str(n): n for n in range(20)}, "lot"), "plates"
        )
        return (
            compute_limit_of_detection(
                _make_summary(spark, results), calibrators_df, plates_df
            )
            .first()
            .detection_limit
        )

    assert compute_limit(high=(20, 20), low=(19, 20)) == 0.01
    assert compute_limit(high=(20, 20), low=(19, 19)) == 1.0
    assert compute_limit(high=(18, 20), low=(20, 20)) is None


def test_unpaired_readings_are_reported_with_reasons(spark):
    cases = [
        ("A01", "S", "FAM", None),
        ("A01", "S", "HEX", None),
        ("A01", "S", "HEX", "READ_TWICE"),
        ("A02", "S", "FAM", "UNNAMED"),
        ("A02", None, "HEX", "UNNAMED"),
        ("A03", None, "FAM", None),
        ("A03", "S", "HEX", None),
        ("A04", "S", "FAM", "NO_PARTNER"),
        (None, "S", "HEX", "UNNAMED"),
    ]
    rows = [
        Reading("p", row_no, well, sample, dye, dye, 1.0, 1)
        for row_no, (well, sample, dye, _) in enumerate(cases)
    ]
    unpaired = values(
        unpaired_readings(tag_channels(frame(spark, rows))), "row_no", "reason"
    )
    assert unpaired == [(row_no, row[3]) for row_no, row in enumerate(cases) if row[3]]


def test_masked_outliers_are_removed_in_successive_rounds(spark, tmp_path):
    targets = [10, 11] * 4 + [30, 300, 3000]
    write_rows(
        tmp_path / "readings.parquet",
        make_plate(("S", target, 1000) for target in targets),
        "readings",
    )
    result_df = repeated_outlier_removal(spark, str(tmp_path))
    assert [
        round_no for _, round_no in values(result_df, "row_no", "removed_in_round")
    ] == [None] * 8 + [3, 2, 1]


def test_each_acceptance_rule_rejects_last_plate_in_violating_sequence(spark):
    # The median is 100 and the median absolute deviation is 1, so the estimated standard deviation is 1.483.
    deviations = [5, -3, -3, 0, 2, 2, 2, 2, 0, *[-1] * 10, 0, 0, 1, 1, 1, 1, 1, 1]
    results = [
        (f"p{i:02d}", "C", 100.0 + deviation) for i, deviation in enumerate(deviations)
    ] + [("none", "S", 1.0)]
    plates_df = frame(
        spark,
        _make_run_log({plate_id: day for day, (plate_id, _, _) in enumerate(results)}),
        "plates",
    )
    verdicts_df = evaluate_runs(
        _make_summary(spark, results),
        frame(spark, [("C", None)], "calibrators"),
        plates_df,
    )
    assert values(
        verdicts_df.where("verdict != 'ACCEPT'"), "plate_id", "broken_rules", "verdict"
    ) == [
        ("none", None, "UNCHECKED"),
        ("p00", "1_3s", "REJECT"),
        ("p02", "2_2s", "REJECT"),
        ("p07", "4_1s", "REJECT"),
        ("p18", "10_x", "REJECT"),
    ]


def test_milestones_grade_nearest_result_with_inclusive_bounds(spark):
    released_df = _make_patient_histories(
        spark,
        on_the_goals=[(0, 50), (46, 10), (227, 1), (365, 0.1)],
        just_above=[(0, 50), (81, 1), (101, 99), (182, 10), (410, 1.01)],
        absent=[(0, 50), (45, 1), (228, 1)],
    )
    assert values(
        patients.grade_milestones(released_df),
        "patient_id",
        "milestone_month",
        "day_no",
        "grade",
    ) == [
        *((0, 3, 46, "OPTIMAL"), (0, 6, 227, "OPTIMAL"), (0, 12, 365, "OPTIMAL")),
        *((1, 3, 101, "WARNING"), (1, 6, 182, "WARNING"), (1, 12, 410, "FAILURE")),
        *(
            (2, 3, None, "MISSED"),
            (2, 6, None, "MISSED"),
            (2, 12, None, "NO_FOLLOW_UP"),
        ),
    ]


def _make_replicates(sample, target):
    return [(sample, target - 1, 1000), (sample, target + 1, 1000)]


def test_recall_falls_back_to_latest_valid_result(spark):
    contaminated_ntc = [("NTC", 3, 0)]
    readings = [
        *make_plate(
            [
                *CONTROL_WELLS,
                *_make_replicates("same", 6),
                *_make_replicates("lower", 6),
            ],
            "sound",
        ),
        *make_plate(
            [
                *CONTROL_WELLS,
                *contaminated_ntc,
                *_make_replicates("same", 8),
                *_make_replicates("redone", 8),
            ],
            "dirty",
        ),
        *make_plate(
            [
                *CONTROL_WELLS,
                *contaminated_ntc,
                *_make_replicates("lower", 50),
                ("lower", None, 1000),
            ],
            "worse",
        ),
        *make_plate(
            [
                *CONTROL_WELLS,
                ("NTC", 0, 0),
                *_make_replicates("redone", 8),
                ("only", 9, 1000),
                ("only", None, 1000),
            ],
            "last",
        ),
    ]
    plates_df = frame(
        spark, _make_run_log({"sound": 1, "dirty": 2, "worse": 3, "last": 4}), "plates"
    )
    audited_df = audit_results(
        frame(spark, [row for row in readings if row.conc is not None]),
        frame(spark, [], "calibrators"),
        plates_df,
    )
    specimens_df = frame(
        spark,
        [(name, None, START, None) for name in ("same", "lower", "redone", "only")],
        "specimens",
    )
    assert values(
        build_recall_list(audited_df, specimens_df, plates_df),
        "sample",
        "plate_id",
        "reasons",
        "new_plate_id",
        "action",
    ) == [
        ("lower", "worse", "MISPAIRED|CONTAMINATION", "sound", "AMEND"),
        ("only", "last", "MISPAIRED", None, "RETEST"),
        ("same", "dirty", "CONTAMINATION", "sound", "CONFIRM"),
    ]


def test_history_adds_version_when_result_changes_or_is_restored(spark):
    rows = make_plate([*CONTROL_WELLS, *_make_replicates("P1", 11)], "a:1")
    target, reference = rows[4:6]
    changes = [
        (1, "upsert", reference._replace(droplets=9)),
        *(
            (2, "upsert", target._replace(conc=999)),
            (2, "upsert", target._replace(conc=30)),
        ),
        *((3, "delete", reference), (4, "hold", reference), (5, "upsert", reference)),
    ]
    change_log = [
        (i, _day(day), op, *row[:-1]) for i, (day, op, row) in enumerate(changes)
    ]
    history_df = build_result_history(
        frame(spark, rows * 2), frame(spark, change_log[::-1] * 2, "reading_changes")
    )
    history_df = history_df.where("sample = 'P1'").checkpoint()
    assert values(
        history_df, "plate_id", "version_no", "valid_from", "valid_to", "corr_pct_is"
    ) == [
        ("a:1", 1, None, _day(2), approx(0.89)),
        ("a:1", 2, _day(2), _day(3), approx(1.78)),
        ("a:1", 3, _day(5), None, approx(1.78)),
    ]
    as_of_versions = [
        values(get_results_as_of(history_df, _day(day)), "version_no")
        for day in (1, 2, 3, 9)
    ]
    assert as_of_versions == [[(1,)], [(2,)], [], [(3,)]]


def test_release_job_reports_every_specimen_and_is_idempotent(spark, tmp_path):
    edited_rows = make_plate([*CONTROL_WELLS, *_make_replicates("typo", 11)], "edited")
    legacy_rows = [
        row._replace(dye=None)
        for row in make_plate([*CONTROL_WELLS, *_make_replicates("old", 201)], "old")
    ]
    incomplete_rows = make_plate(
        [*_make_replicates("held", 5), *_make_replicates("old", 5)], "short"
    )[1:]
    rows_without_controls = make_plate(_make_replicates("rerun", 5))
    tables = {
        "readings": edited_rows
        + legacy_rows
        + incomplete_rows
        + rows_without_controls
        + make_plate([*CONTROL_WELLS, *_make_replicates("gone", 5)], "again"),
        "reading_changes": [
            (row.row_no, START, "upsert", *row._replace(sample="fixed")[:-1])
            for row in edited_rows[4:]
        ],
        "workbooks": [
            (
                "again.xlsx",
                START,
                make_plate_export(
                    make_plate([*CONTROL_WELLS, *_make_replicates("new", 1)])
                ),
            )
        ],
        "plates": _make_run_log({"edited": 1}),
        "instruments": [(1, "lab", None)],
        "assay_settings": [(5, "lab", START, 0.5, None, None, None)],
        "specimens": [
            (name, 1, START, None)
            for name in ("fixed", "gone", "held", "new", "old", "rerun")
        ],
    }
    for name, rows in tables.items():
        write_rows(tmp_path / f"{name}.parquet", rows, name)
    for _ in range(2):
        states_df = release_results(spark, str(tmp_path), str(tmp_path / "store")).drop(
            "patient_id"
        )
        assert values(states_df, *states_df.columns) == [
            ("fixed", "RELEASED", 1, 0, 1, "edited", 5, approx(0.5), "MR2"),
            ("gone", "NOT_RUN", 0, 0, 0, None, None, None, None),
            ("held", "HELD", 1, 1, 0, None, None, None, None),
            ("new", "RELEASED", 1, 0, 1, "again", None, 0, "UNDETECTED"),
            ("old", "RELEASED", 2, 1, 1, "old", None, approx(17.8), "NONE"),
            ("rerun", "RERUN", 1, 0, 0, None, None, None, None),
        ]

    updated_readings = tables["readings"] + make_plate(
        [*CONTROL_WELLS, *_make_replicates("gone", 11)], "late"
    )
    write_rows(tmp_path / "readings.parquet", updated_readings, "readings")
    reused_store_df, fresh_store_df = (
        release_results(spark, str(tmp_path), str(tmp_path / folder))
        for folder in ("store", "new")
    )
    assert values(reused_store_df, *reused_store_df.columns) == values(
        fresh_store_df, *fresh_store_df.columns
    )
    assert ("gone", "RELEASED") in values(reused_store_df, "sample", "state")
