"""Property-based tests comparing Spark results on random plates with a per-plate exact-arithmetic reference."""

from __future__ import annotations

from fractions import Fraction
from statistics import mean, variance

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pytest import approx

from platequant import analyze_corrected
from tests.builders import frame, make_plate

WELL_STRATEGY = st.tuples(
    st.sampled_from(["Negative", "A", "B"]),
    st.sampled_from([None, 0, 1, 1, 1, 1, 2, 3, 64]),
    st.sampled_from([None, 0, 256, 256, 256, 256, 512]),
)
PLATES_STRATEGY = st.lists(
    st.lists(WELL_STRATEGY, min_size=8, max_size=40), min_size=12, max_size=20
)


def exact_summary(wells):
    """Yield each sample with its expected kept well count, corrected target and corrected percentage."""
    kept_by_sample = {}
    for sample in {well[0] for well in wells}:
        replicates = [
            (target or 0, ref or 0) for name, target, ref in wells if name == sample
        ]
        ratios = [
            Fraction(target, ref) if ref else Fraction(0) for target, ref in replicates
        ]
        squared_threshold = 4 * variance(ratios) if len(replicates) > 1 else 0
        kept_by_sample[sample] = [
            well
            for well, x in zip(replicates, ratios, strict=True)
            if x == 0 or (x - mean(ratios)) ** 2 < squared_threshold
        ]
    controls = [
        Fraction(target)
        for name, target, _ in wells
        if name == "Negative" and target is not None
    ]
    for sample, replicates in kept_by_sample.items():
        if replicates and not (controls and kept_by_sample["Negative"]):
            yield sample, (len(replicates), None, None)
        elif replicates:
            target = float(
                max(
                    sum(target for target, _ in replicates)
                    - len(replicates) * mean(controls),
                    0,
                )
            )
            ref = sum(ref for _, ref in replicates)
            yield sample, (
                len(replicates),
                approx(target),
                approx(100 * target / ref) if ref else None if target else 0,
            )


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(plates=PLATES_STRATEGY, random=st.randoms(use_true_random=True))
def test_results_match_reference_regardless_of_row_order_duplicates_and_other_plates(
    spark, plates, random
):
    rows = [
        row
        for plate_no, wells in enumerate(plates)
        for row in make_plate(wells, str(plate_no))
    ]
    rows += random.sample(rows, len(rows) // 3)
    random.shuffle(rows)
    summary = analyze_corrected(frame(spark, rows)).summary.collect()
    assert {
        (row.plate_id, row.sample): (row.n_kept, row.corr_target, row.corr_pct_ratio)
        for row in summary
    } == {
        (str(plate_no), sample): result
        for plate_no, wells in enumerate(plates)
        for sample, result in exact_summary(wells)
    }
