"""Test the corrected and uncorrected analyses against hand-calculated results for small plates."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pytest import approx

from platequant import AssayConfig, RunStamp, analyze_corrected, analyze_uncorrected
from platequant.analytics.method_audits import find_denominator_swaps
from platequant.operators.channels import split_channels, tag_channels
from platequant.operators.outliers import flag_outliers, kept_wells
from platequant.operators.pairing import pair_channels, unpaired_readings
from tests.builders import (
    CONTROL_WELLS,
    ALL_BRANCH_WELLS,
    index_by,
    frame,
    make_plate,
    values,
)

PLATES = {
    "every branch": ALL_BRANCH_WELLS,
    "stray control": [
        *[("Negative", 1, 1000)] * 5,
        ("Negative", 7, 1000),
        ("P1", 10, 1000),
        ("P1", 20, 1000),
    ],
    "interleaved": [
        ("A", 100, 1000),
        ("B", 10, 500),
        ("B", 30, 500),
        *[("A", 10, 1000)] * 5,
        *[("Negative", 0, 1000)] * 2,
    ],
    "lone control": [("Negative", 1, 1000), ("P1", 10, 1000), ("P1", 20, 1000)],
    "blanks": [
        *CONTROL_WELLS,
        ("Negative", None, 1000),
        ("M", math.nan, 1000, None),
        ("M", 10, 1000),
        ("M", 20, 1000),
    ],
    "rounding": [("R", 2.5, 1000.5), ("R", 3.5, 1001.5), ("R", 0.75, 998.75)],
    "on the bound": [("E", 250, 1000), ("E", 750, 1000), *[("E", 500, 1000)] * 7],
    "identical": [*[("T", 1, 1000)] * 3, ("Z", 0, 1000)],
    "residue": [
        ("Negative", 0.1, 1000),
        ("Negative", 0.2, 0),
        ("Negative", 0.4, 0),
        ("Same", 0.7 / 3, 0),
    ],
}


@pytest.fixture(scope="module")
def readings(spark):
    return frame(
        spark,
        [row for name, wells in PLATES.items() for row in make_plate(wells, name)],
    )


def _index_by_plate(df, key):
    rows_by_plate = {name: {} for name in PLATES}
    for row in df.orderBy(key).collect():
        rows_by_plate[row.plate_id][row[key]] = row
    return rows_by_plate


@pytest.fixture(scope="module")
def corrected(readings):
    return _index_by_plate(analyze_corrected(readings).summary, "sample")


@pytest.fixture(scope="module")
def uncorrected(readings):
    return _index_by_plate(analyze_uncorrected(readings).summary, "sample")


@pytest.fixture(scope="module")
def wells(readings):
    return _index_by_plate(analyze_corrected(readings).wells, "well")


def _result(row):
    return (
        row.n_kept,
        row.target_sum,
        row.ref_sum,
        row.corr_target,
        row.corr_pct_ratio,
        row.corr_pct_is,
        row.status,
    )


def _outliers(plate_wells):
    return [well for well, row in plate_wells.items() if row.outlier_well == "Yes"]


def test_summary_covers_every_branch(corrected):
    assert {
        sample: _result(row) for sample, row in corrected["every branch"].items()
    } == {
        "Negative": (2, 2, 2000, 0, 0, 0, "OK"),
        "P1": (5, 50, 5000, 45, approx(0.9), approx(0.801), "OK"),
        "Low": (2, 1, 2000, 0, 0, 0, "OK"),
        "NoRef": (2, 12, 0, 10, None, None, "ND"),
        "NTC": (2, 0, 0, 0, 0, 0, "OK"),
    }


def test_extreme_single_and_identical_wells_are_outliers_unless_zero(wells):
    plate_wells = wells["every branch"]
    assert [plate_wells[well].sample for well in _outliers(plate_wells)] == [
        "P1",
        "Single",
        "Twin",
        "Twin",
    ]
    assert _outliers(wells["identical"]) == ["A01", "A02", "A03"]


def test_well_exactly_at_threshold_is_outlier(wells):
    assert _outliers(wells["on the bound"]) == ["A01", "A02"]


def test_low_droplet_well_is_flagged_but_still_pooled(wells, corrected):
    assert [row.low_droplets for row in wells["every branch"].values()] == [
        ".",
        ".",
        "11999",
        *["."] * 14,
    ]
    assert corrected["every branch"]["P1"].droplets_sum == 68999


def test_outliers_are_included_in_subtracted_background_but_not_reported_background(
    readings, corrected
):
    assert _result(corrected["stray control"]["P1"]) == (
        2,
        30,
        2000,
        26,
        approx(1.3),
        approx(1.157),
        "OK",
    )
    metadata = index_by(
        analyze_corrected(readings).run_metadata(
            RunStamp("x", datetime(2024, 3, 4, 5, 6, 7))
        ),
        "plate_id",
    )
    assert metadata["stray control"][1:] == (
        "x",
        "2024-03-04 05:06:07",
        0.89,
        6,
        5,
        2,
        5,
    )
    assert metadata["lone control"][4:] == (1, 0, None, None)


def test_corrected_results_are_null_without_kept_control(corrected):
    (row,) = corrected["lone control"].values()
    assert _result(row) == (2, 30, 2000, None, None, None, "NO_CONTROL")


def test_missing_value_is_excluded_from_sums_but_well_is_counted(corrected):
    assert _result(corrected["blanks"]["M"]) == (
        3,
        30,
        3000,
        27,
        approx(0.9),
        approx(0.801),
        "OK",
    )
    assert corrected["blanks"]["M"].droplets_sum == 30000


def test_floating_point_error_is_not_treated_as_signal(corrected):
    assert [_result(row)[3:] for row in corrected["residue"].values()] == [
        (0, 0, 0, "OK")
    ] * 2


def test_each_sample_is_divided_by_its_own_reference(readings, corrected):
    assert [corrected["interleaved"][sample].corr_pct_ratio for sample in "AB"] == [
        1,
        4,
    ]
    swaps = values(
        find_denominator_swaps(analyze_corrected(readings)),
        "sample",
        "other_sample",
        "swapped_pct_is",
    )
    assert swaps == [("A", "B", approx(5 * 0.89)), ("B", "A", approx(0.8 * 0.89))]


def test_corrected_orders_samples_by_first_well_and_uncorrected_by_first_kept_well(
    corrected, uncorrected
):
    assert (
        corrected["interleaved"]["A"].first_row
        < corrected["interleaved"]["B"].first_row
    )
    assert {
        name: row.sample_no for name, row in uncorrected["interleaved"].items()
    } == {"B": 1, "A": 2, "Negative": 3}


def test_uncorrected_rounds_wells_half_to_even_and_truncates_sums(
    readings, uncorrected
):
    rounded_df = analyze_uncorrected(readings).wells.where("plate_id = 'rounding'")
    copies = values(rounded_df, "well", "target_copies", "ref_copies")
    assert copies == [("A01", 2, 1000), ("A02", 4, 1002), ("A03", 1, 999)]
    assert uncorrected["rounding"]["R"][3:] == (6, 3000, 0.0022, 0.2249, 45000, "OK")


def test_uncorrected_distinguishes_nd_from_undefined_on_zero_reference(uncorrected):
    results = [uncorrected["every branch"][name] for name in ("NoRef", "NTC")]
    assert [(row.ratio, row.status) for row in results] == [
        (None, "ND"),
        (None, "UNDEFINED"),
    ]


@pytest.mark.parametrize(
    ("pairing", "targets"), [("position", [10, 30, None]), ("well", [10, None, 30])]
)
def test_missing_row_shifts_only_positional_pairing(spark, pairing, targets):
    rows = [
        row
        for row in make_plate([("P1", 10, 1000), ("P1", 20, 1000), ("P1", 30, 1000)])
        if row.conc != 20
    ]
    paired_df = pair_channels(frame(spark, rows * 3), pairing=pairing)
    assert values(paired_df, "well", "target_conc") == list(
        zip(["A01", "A02", "A03"], targets, strict=True)
    )


def test_pairing_by_well_reports_unpaired_readings_with_reasons(spark):
    fam, hex_, unmatched, _ = make_plate([("P1", 1, 10), ("P1", 2, 10)])
    rows = [
        fam,
        hex_,
        hex_,
        unmatched,
        fam._replace(row_no=8),
        hex_._replace(row_no=9, well=None),
    ]
    unpaired_df = unpaired_readings(tag_channels(frame(spark, rows)))
    assert values(unpaired_df, "row_no", "reason") == [
        (4, "NO_PARTNER"),
        (8, "READ_TWICE"),
        (9, "UNNAMED"),
    ]


@pytest.mark.parametrize(
    ("source", "refs", "targets"),
    [("dye", [3], []), ("target", [3, 5], [2, 4]), ("either", [3], [4])],
)
def test_channel_names_match_exactly(spark, source, refs, targets):
    rows = [
        row._replace(dye=dye)
        for row, dye in zip(
            make_plate(CONTROL_WELLS), ["fam", "HEX", None, "HEX "], strict=True
        )
    ]
    actual = [
        [row_no for (row_no,) in values(df, "row_no")]
        for df in split_channels(frame(spark, rows), source)
    ]
    assert actual == [refs, targets]


def test_all_assay_constants_are_configurable(spark):
    config = AssayConfig(
        "Cy5", "VIC", outlier_sds=1, control_name="NEG", min_droplets=16000, is_factor=2
    )
    rows = make_plate(
        [
            ("NEG", 0.5, 100),
            ("NEG", 1.5, 100),
            ("P", 10, 100),
            ("P", 12, 100),
            ("P", 50, 100),
        ]
    )
    analysis = analyze_corrected(
        frame(spark, rows).replace({"FAM": "Cy5", "HEX": "VIC"}), config
    )
    assert _result(index_by(analysis.summary, "sample")["P"]) == (
        2,
        22,
        200,
        20,
        10,
        20,
        "OK",
    )
    assert analysis.wells.where(F.col("low_droplets") == "15000").count() == 5


def test_operators_chain_with_dataframe_transform(spark):
    kept_df = (
        frame(spark, make_plate(ALL_BRANCH_WELLS))
        .transform(pair_channels)
        .transform(flag_outliers)
        .transform(kept_wells)
    )
    assert kept_df.count() == 13


def test_invalid_options_raise_value_error(readings):
    with pytest.raises(ValueError, match="paired by"):
        pair_channels(readings, pairing="row")
    with pytest.raises(ValueError, match="named by"):
        pair_channels(readings, by="colour")
    with pytest.raises(ValueError, match="both"):
        AssayConfig(target_channel="HEX")
