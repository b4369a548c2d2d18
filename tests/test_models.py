from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from platequant.models.forecast import train_and_forecast
from platequant.models.plate_anomalies import anomaly_scores
from platequant.models.sample_swaps import find_outlier_results, find_suspected_swaps
from platequant.models.well_rejection import train_and_score
from platequant.queries.inputs import released
from platequant.queries.sql import load_sql
from platequant.sources.tables import read_tables
from tests.builders import CONTROL_WELLS, index_by, frame, make_plate, values
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables

CUTOFF = datetime(2025, 1, 1)
RELEASED = "sample string, patient_id bigint, collected_at timestamp_ntz, plate_id string, pct_is double"


def test_rejection_model_meets_auc_threshold_on_held_out_wells(
    spark, data_dir, tmp_path
):
    scores_df = train_and_score(
        *read_tables(spark, data_dir, "readings", "well_reviews"), CUTOFF, str(tmp_path)
    )
    assert_same_rows(
        scores_df.drop("reject_prob"), run_sql(load_sql("well_labels"), data_dir)
    )

    held_out = scores_df.where("held_out").toPandas()
    rejected, accepted = (
        held_out.reject_prob[held_out.label == label].to_numpy()
        for label in ("reject", "accept")
    )
    auc = (np.sign(rejected[:, None] - accepted).mean() + 1) / 2
    assert auc >= 0.85
    assert spark.read.parquet(str(tmp_path / "quality")).first() == (
        len(rejected),
        len(accepted),
        approx(auc),
    )


def test_scores_ignore_post_cutoff_labels_and_are_valid_for_edge_case_wells(
    spark, tmp_path
):
    tables = make_edge_case_tables()
    relabeled_reviews = [
        (*review[:4], "reject") if review[3] >= CUTOFF else review
        for review in tables["well_reviews"]
    ]

    def score_wells(readings, reviews, output_dir):
        scores_df = train_and_score(
            frame(spark, readings),
            frame(spark, reviews, "well_reviews"),
            CUTOFF,
            str(output_dir),
        )
        return values(scores_df, "plate_id", "row_no", "reject_prob")

    baseline = score_wells(tables["readings"], tables["well_reviews"], tmp_path / "a")
    assert baseline == score_wells(
        tables["readings"][::-1], relabeled_reviews, tmp_path / "b"
    )
    assert all(0 <= probability <= 1 for *_, probability in baseline)


def test_reject_probability_defaults_to_half_without_labels(spark, tmp_path):
    scores_df = train_and_score(
        frame(spark, make_plate(CONTROL_WELLS)),
        frame(spark, [], "well_reviews"),
        CUTOFF,
        str(tmp_path),
    )
    assert values(scores_df, "reject_prob") == [(0.5,), (0.5,)]


def test_forecast_outperforms_naive_baseline(spark, data_dir, tmp_path):
    forecasts_df = train_and_forecast(released(spark, data_dir), CUTOFF, str(tmp_path))
    assert_same_rows(
        forecasts_df.drop("predicted_log"),
        run_sql(load_sql("follow_up_levels"), data_dir),
    )

    forecasts_pdf = forecasts_df.toPandas()
    errors = forecasts_pdf[["predicted_log", "previous_log"]].sub(
        forecasts_pdf.actual_log, axis=0
    )
    rmse, naive_rmse = np.sqrt((errors**2).mean())
    assert rmse <= 0.9 * naive_rmse
    assert spark.read.parquet(str(tmp_path / "errors")).first() == approx(
        (len(forecasts_pdf), rmse, naive_rmse)
    )


def _make_patient_histories(n_patients, n_visits, noise_sd):
    """Generate synthetic results around each patient's baseline level, with ten patients per plate."""
    rng = Random(0)
    return {
        (patient, visit): (
            f"S{patient}-{visit}",
            patient,
            datetime(2024, 1, 1) + timedelta(days=100 * visit),
            f"plate {visit}/{patient // 10}",
            10 ** (patient % 10 / 2 - 2.5 + rng.gauss(0, noise_sd)),
        )
        for patient in range(n_patients)
        for visit in range(n_visits)
    }


def test_forecast_has_no_leakage_from_target_or_future_results(spark, tmp_path):
    results_df = frame(spark, _make_patient_histories(30, 7, 0.3).values(), RELEASED)
    modified_df = results_df.withColumn(
        "pct_is", F.expr("IF(sample RLIKE '-[56]$', 50, pct_is)")
    )

    def run_forecast(df, output_dir):
        forecasts_df = train_and_forecast(df, CUTOFF, str(output_dir)).where(
            "sample RLIKE '-[45]$'"
        )
        return values(forecasts_df, "sample", "predicted_log")

    baseline = run_forecast(results_df, tmp_path / "a")
    assert len(baseline) == 60
    assert baseline == run_forecast(modified_df, tmp_path / "b")


def test_detects_injected_swaps_but_not_persistent_changes_or_cross_plate_swaps(spark):
    results = _make_patient_histories(400, 5, 0.05)

    def swap(a, b):
        results[a], results[b] = (*results[a][:4], results[b][4]), (
            *results[b][:4],
            results[a][4],
        )

    swap((1, 2), (7, 2))
    swap((12, 1), (16, 1))
    swap((52, 4), (58, 4))
    swap((3, 2), (28, 2))
    for visit in (2, 3, 4):
        swap((31, visit), (38, visit))
    suspected_swaps = values(
        find_suspected_swaps(frame(spark, results.values(), RELEASED)),
        "sample",
        "partner_sample",
    )
    assert suspected_swaps == [("S1-2", "S7-2"), ("S12-1", "S16-1"), ("S52-4", "S58-4")]


def test_typical_decline_after_first_result_is_not_flagged_as_swap(spark):
    declining_rows = [
        (*row[:3], "one plate", row[4] / 100**visit)
        for (_, visit), row in _make_patient_histories(100, 2, 0.1).items()
    ]
    assert find_suspected_swaps(frame(spark, declining_rows, RELEASED)).isEmpty()


def test_grid_based_swap_detection_matches_brute_force(spark):
    rng = Random(1)
    rows = [
        (
            *row[:3],
            "one plate",
            10 ** rng.uniform(-3, 2) if rng.random() < 0.05 else row[4],
        )
        for row in _make_patient_histories(400, 5, 0.3).values()
    ]
    results_df = frame(spark, rows, RELEASED)
    expected_pairs = []
    for a, b in combinations(
        find_outlier_results(results_df).orderBy("sample").collect(), 2
    ):
        original_z = np.array(
            [(a.observed - a.expected) / a.sd, (b.observed - b.expected) / b.sd]
        )
        swapped_z = np.array(
            [(a.observed - b.expected) / b.sd, (b.observed - a.expected) / a.sd]
        )
        if (
            a.patient_id != b.patient_id
            and original_z.prod() < 0
            and np.abs(swapped_z).max() <= 2
        ):
            expected_pairs.append(
                (
                    a.sample,
                    b.sample,
                    approx((original_z @ original_z - swapped_z @ swapped_z) / 2),
                )
            )
    assert len(expected_pairs) > len({sample for sample, _, _ in expected_pairs})
    assert (
        values(find_suspected_swaps(results_df), "sample", "partner_sample", "evidence")
        == expected_pairs
    )


@pytest.fixture(scope="module")
def anomalies(spark):
    """Score plates from two instruments with different baseline droplet counts; the first has three anomalous plates."""
    rng = Random(0)

    def jitter(level):
        return level * rng.uniform(0.9, 1.1)

    def make_wells(droplets, blank=0.0, reference=2000):
        levels = [("Negative", 0.2), ("NTC", blank), ("P1", 50), ("P2", 300)] * 4
        return [
            (name, jitter(level), jitter(reference), int(rng.gauss(droplets, 400)))
            for name, level in levels
        ]

    plates = {
        f"usual {n}": (1 + n % 2, make_wells(13500 if n % 2 else 20000))
        for n in range(40)
    } | {
        "few droplets": (1, make_wells(13500)),
        "dirty blank": (1, make_wells(20000, blank=5)),
        "weak reference": (1, make_wells(20000, reference=400)),
    }
    readings = [
        row
        for name, (_, plate_wells) in plates.items()
        for row in make_plate(plate_wells, name)
    ]
    plate_rows = [
        (name, instrument, datetime(2024, 1, 1), None, None, None)
        for name, (instrument, _) in plates.items()
    ]
    return index_by(
        anomaly_scores(frame(spark, readings), frame(spark, plate_rows, "plates")),
        "plate_id",
    )


def test_anomalous_plates_are_flagged_per_instrument_with_correct_main_trait(anomalies):
    assert {
        name: row.main_trait for name, row in anomalies.items() if row.is_unusual
    } == {
        "few droplets": "droplet_yield",
        "dirty blank": "blank_signal",
        "weak reference": "reference_level",
    }


def test_plates_are_ranked_within_their_instrument(anomalies):
    ranked_plates = sorted(
        (row for row in anomalies.values() if row.instrument_id == 1),
        key=lambda row: -row.anomaly_score,
    )
    assert [row.place for row in ranked_plates] == list(range(1, 24))
