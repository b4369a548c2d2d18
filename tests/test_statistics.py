"""Check iterative, resampled and approximate results against brute-force reference implementations."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from platequant import analyze_corrected
from platequant.analytics.bootstrap import (
    compute_bootstrap_intervals,
    draw_resample_counts,
)
from platequant.analytics.consensus import compute_robust_consensus
from platequant.analytics.contamination import build_control_chart, smooth_backgrounds
from platequant.queries import calibration, methods, patients, quality
from platequant.queries.sql import load_sql
from tests.builders import index_by, frame, make_plate, values
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="module", params=["sample tables", "odd tables"])
def folder(request, data_dir, tmp_path_factory):
    return (
        data_dir
        if request.param == "sample tables"
        else write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    )


def _table(sql_name, folder):
    return run_sql(load_sql(sql_name), folder).to_pandas()


def algorithm_a(results):
    location = np.median(results)
    sd = 1.483 * np.median(np.abs(results - location))
    for _ in range(1000 if sd else 0):
        clipped = np.clip(results, location - 1.5 * sd, location + 1.5 * sd)
        previous, (location, sd) = (location, sd), (
            clipped.mean(),
            1.134 * clipped.std(ddof=1),
        )
        if np.abs(np.subtract(previous, (location, sd))).max() <= 1e-8 * location:
            break
    return approx((len(results), location, sd), rel=1e-10)


def test_calibrator_consensus(spark, folder):
    calibrators = pd.read_parquet(f"{folder}/calibrators.parquet")
    results = (
        _table("usable_results", folder)
        .merge(calibrators, on="sample")
        .groupby("sample")
        .corr_pct_is
    )
    actual = index_by(calibration.calibrator_robust_consensus(spark, folder), "sample")
    assert {name: row[2:] for name, row in actual.items()} == {
        name: algorithm_a(group.to_numpy())
        for name, group in results
        if len(group) >= 3
    }


def test_consensus_is_exact_with_coarse_bins(spark):
    skewed = np.random.default_rng(0).lognormal(size=300)
    samples = {"skewed": skewed, "mostly zero": [0, 0, 0, 5], "too few": [1, 2]}
    rows = [(name, value) for name, group in samples.items() for value in group]
    actual = index_by(
        compute_robust_consensus(
            frame(spark, rows, "sample string, value double"), bins=12
        ),
        "sample",
    )
    assert {name: row[1:] for name, row in actual.items()} == {
        "skewed": algorithm_a(skewed),
        "mostly zero": (4, 0, 0),
    }


def test_instrument_and_lot_effects_match_ridge_regression(spark, folder):
    results = _table("calibrator_results", folder).dropna(subset="lot")
    bias = np.log(results.corr_pct_is / results.assigned_is)
    design = pd.get_dummies(results[["instrument_id", "lot"]].astype(str), dtype=float)
    ridge_design = np.vstack([design, np.eye(design.shape[1])])
    solution, *_ = np.linalg.lstsq(
        ridge_design, np.r_[bias - bias.mean(), np.zeros(design.shape[1])]
    )
    effects = dict(zip(design.columns, solution, strict=True))

    def compute_expected(instrument, lot, n):
        a = effects[f"instrument_id_{instrument}"]
        b = effects[f"lot_{lot}"]
        return approx((n, *np.exp([a, b, bias.mean() + a + b])), rel=1e-9)

    assert {
        row[:2]: row[2:]
        for row in calibration.instrument_lot_effects(spark, folder).collect()
    } == {
        key: compute_expected(*key, n)
        for key, n in results.groupby(["instrument_id", "lot"]).size().items()
    }


def _is_close_to_true_interval(row, targets, refs):
    draws = np.random.default_rng(1).integers(len(targets), size=(10_000, len(targets)))
    resampled_pcts = 100 * targets[draws].sum(axis=1) / refs[draws].sum(axis=1)
    a, b, c, d = np.quantile(resampled_pcts, [0.005, 0.05, 0.95, 0.995]) + [
        -1e-9,
        1e-9,
        -1e-9,
        1e-9,
    ]
    assert (row.n_wells, row.pooled_pct) == approx(
        (len(targets), 100 * targets.sum() / refs.sum())
    )
    assert (
        (targets / refs * 100).min()
        <= row.pct_low
        <= row.pct_high
        <= (targets / refs * 100).max()
    )
    return a <= row.pct_low <= b and c <= row.pct_high <= d


def test_bootstrap_intervals(spark, folder):
    wells = (
        _table("well_table", folder)
        .query("outlier_well == '.' and ref_conc > 0")
        .dropna(subset="target_conc")
    )
    samples = {
        key: group
        for key, group in wells.groupby(["plate_id", "sample"])
        if len(group) >= 3
    }
    actual = {
        row[:2]: row
        for row in methods.bootstrap_ratio_intervals(spark, folder).collect()
    }
    assert actual.keys() == samples.keys()
    within_tolerance = [
        _is_close_to_true_interval(
            actual[key], group.target_conc.to_numpy(), group.ref_conc.to_numpy()
        )
        for key, group in samples.items()
    ]
    assert np.mean(within_tolerance) >= 0.99


@pytest.mark.parametrize("n_wells", [3, 10, 11, 47])
def test_chunked_resampling_preserves_sample_size_and_draws_uniformly(n_wells):
    counts = np.hstack(
        [
            draw_resample_counts(n_wells, chunk, piece_wells=10)
            for chunk in range(-(-n_wells // 10))
        ]
    )
    assert set(counts.sum(axis=1)) == {n_wells}
    assert counts.mean(axis=0) == approx([1] * n_wells, abs=0.1)


def test_large_sample_interval_is_invariant_to_duplicates_order_and_partitioning(
    spark, cramped
):
    targets, refs = np.random.default_rng(2).uniform(1, 2, size=(2, 2500))
    rows = make_plate(
        [("huge", *well) for well in zip(targets, refs, strict=True)]
        + [("small", n, 10) for n in (1, 2, 3)]
    )
    analyses = analyze_corrected(frame(spark, rows)), analyze_corrected(
        frame(cramped, rows[::-1] * 11)
    )
    first_df, second_df = (
        compute_bootstrap_intervals(analysis.flagged) for analysis in analyses
    )
    assert_same_rows(first_df, second_df)
    actual = index_by(first_df, "sample")
    ratios = targets / refs
    inlier_mask = np.abs(ratios - ratios.mean()) < 2 * ratios.std(ddof=1)
    assert _is_close_to_true_interval(
        actual["huge"], targets[inlier_mask], refs[inlier_mask]
    )
    assert actual["small"][2:] == approx((3, 20, 10, 30))


def test_approximate_quantiles_are_within_rank_error(spark, folder):
    readings = _table("clean_readings", folder).merge(
        pd.read_parquet(f"{folder}/plates.parquet"), on="plate_id"
    )
    sources = {
        "droplets": ("HEX", "droplets"),
        "ref_conc": ("HEX", "conc"),
        "target_conc": ("FAM", "conc"),
    }
    exact = {
        (instrument, measure): np.sort(group.dropna())
        for measure, (channel, column) in sources.items()
        for instrument, group in readings[readings.channel == channel].groupby(
            "instrument_id"
        )[column]
    }
    actual = {
        row[:2]: row for row in quality.approx_well_quantiles(spark, folder).collect()
    }
    assert {key: row.n_values for key, row in actual.items()} == {
        key: len(ordered) for key, ordered in exact.items()
    }
    for key, ordered in exact.items():
        for quantile, estimate in zip((0.05, 0.5, 0.95), actual[key][3:], strict=True):
            low, high = np.quantile(
                ordered, [quantile - 0.005, quantile + 0.005], method="inverted_cdf"
            )
            assert low <= estimate <= high


def test_approximate_patient_counts_are_within_tolerance(spark, folder):
    exact = _table("patients_tested", folder)
    assert {
        row[:2]: row[2:]
        for row in patients.approx_patients_tested(spark, folder).collect()
    } == {
        row[:2]: approx(row[2:], rel=0.05, abs=2)
        for row in exact.itertuples(index=False)
    }


def test_blockwise_smoothing_matches_single_pass_ewma(cramped):
    backgrounds = np.random.default_rng(3).lognormal(size=9000)
    backgrounds[4095] = 1e30
    start = datetime(2024, 1, 1)
    runs = [
        (f"p{n:05d}", 1, start + timedelta(hours=n // 3), background)
        for n, background in enumerate(backgrounds)
    ]
    runs_df = frame(
        cramped,
        runs,
        "plate_id string, instrument_id bigint, run_at timestamp_ntz, background double",
    )
    smoothed = pd.Series(backgrounds).ewm(alpha=0.2, adjust=False).mean()
    (actual,) = smooth_backgrounds(runs_df).collect()
    assert actual == (
        1,
        9000,
        "p08999",
        backgrounds[-1],
        approx(smoothed.iloc[-1], rel=1e-12),
        approx(smoothed.max()),
    )


def test_constant_background_is_in_control(spark):
    readings = [
        row
        for n in range(22)
        for row in make_plate([("Negative", 0.1, 1000)], f"p{n:02d}")
    ]
    plates = [
        (f"p{n:02d}", 1, datetime(2024, 1, 1), None, None, None) for n in range(22)
    ]
    chart_df = build_control_chart(
        frame(spark, readings), frame(spark, plates, "plates")
    )
    assert [row[1:] for row in values(chart_df, "plate_id", "n_prior", "state")] == [
        (min(n, 20), "NEW" if n < 5 else "OK") for n in range(22)
    ]


def test_variance_components_match_dense_matrix_solution(spark, data_dir):
    wells = _table("well_table", data_dir).query("outlier_well == '.' and pct_is > 0")
    wells = wells.merge(pd.read_parquet(f"{data_dir}/calibrators.parquet")).merge(
        _table("sited_plates", data_dir)
    )
    expected = {}
    for sample, group in wells.groupby("sample"):
        levels = [
            group[name].to_numpy()
            for name in ("sample", "site", "instrument_id", "plate_id")
        ]
        group_masks = [
            level[:, None] == level for level in [*levels, np.arange(len(group))]
        ]
        n_groups = [len(np.unique(matrix, axis=0)) for matrix in group_masks]
        if n_groups == sorted(set(n_groups)):
            y = np.log(group.pct_is.to_numpy())
            forms = np.diff(
                [matrix / matrix.sum(axis=0) for matrix in group_masks], axis=0
            )
            variances = np.linalg.solve(
                [[(form * m).sum() for m in group_masks[1:]] for form in forms],
                forms @ y @ y,
            )
            variances[variances < 1e-9] = 0
            expected[sample] = approx(
                (*n_groups[1:], *variances, np.sqrt(variances.sum()))
            )
    actual = {
        row.sample: row[1:]
        for row in calibration.network_variance_components(spark, data_dir).collect()
    }
    assert actual == expected != {}


def test_kinetics_match_exhaustive_breakpoint_regression(cramped, folder):
    expected = {}
    for patient, results in _table("visits", folder).groupby("patient_id"):
        dates = results.collected_at.dt.normalize()
        days = (dates - dates.min()).dt.days.to_numpy()
        log_is = np.log10(np.maximum(results.pct_is.to_numpy(), 0.001))
        fits = []
        for knot in sorted(set(days))[1:-1] if len(set(days)) >= 5 else []:
            design = np.column_stack(
                [
                    days * 0 + 1,
                    np.minimum(days, knot) / 365,
                    np.maximum(days - knot, 0) / 365,
                ]
            )
            coefficients = np.linalg.lstsq(design, log_is)[0]
            fits.append(
                (knot, *coefficients, ((design @ coefficients - log_is) ** 2).sum())
            )
        if fits:
            best_fit = next(
                fit
                for fit in fits
                if fit[-1] <= min(other[-1] for other in fits) + 1e-6
            )
            halving_days = (
                approx(-365 * np.log10(2) / best_fit[2])
                if best_fit[2] < -1e-6
                else None
            )
            expected[patient] = (
                len(days),
                *(approx(value, abs=1e-6) for value in best_fit),
                halving_days,
            )
    actual = {
        row.patient_id: row[1:]
        for row in patients.patient_response_kinetics(cramped, folder).collect()
    }
    assert actual == expected != {}
