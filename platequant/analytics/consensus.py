"""Robust mean and standard deviation of each calibrator across all plates, using ISO 13528 Algorithm A.

The algorithm iteratively winsorises values around the current estimate. A calibrator has too many values
for one task, and a Spark job per iteration would be slow, so the iterations run on a histogram that stores
each bin's count, mean, variance and range. The result is exact unless a clipping bound falls inside a bin's
range; such bins are split and the fit is repeated until none remain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.analytics.common import usable_results
from platequant.functions.columns import alias_columns
from platequant.plans.keys import broadcast_if_small
from platequant.plans.quantiles import interpolated_quantiles
from platequant.plans.workspace import checkpoint, scratch_table

# Constants defined by Algorithm A.
MAD_TO_SD = 1.483
CLIP_SDS = 1.5
CLIPPED_TO_SD = 1.134

TOLERANCE = 1e-8
MAX_ITERATIONS = 1000
MIN_RESULTS = 3
N_BINS = 4096

_FIT_SCHEMA = "sample string, n_results bigint, consensus_is double, robust_sd double, cut_bins array<string>"


def compute_calibrator_consensus(
    summary: DataFrame, calibrators: DataFrame
) -> DataFrame:
    """Return the consensus value, robust SD and assigned level of each calibrator with enough usable results."""
    results = usable_results(summary).join(
        broadcast_if_small(calibrators.select("sample")), "sample", "left_semi"
    )
    fits = compute_robust_consensus(
        results.selectExpr("sample", "corr_pct_is AS value")
    )
    return calibrators.select("sample", "assigned_is").join(fits, "sample")


def compute_robust_consensus(values: DataFrame, bins: int = N_BINS) -> DataFrame:
    """Run Algorithm A on ``value`` for each ``sample``. ``bins`` affects the number of passes, not the result."""
    values = checkpoint(values)
    medians = interpolated_quantiles(values, ["sample"], "value", median=0.5).where(
        f"n_values >= {MIN_RESULTS}"
    )
    with_median = values.join(broadcast_if_small(checkpoint(medians)), "sample")
    initial_estimates = checkpoint(
        interpolated_quantiles(
            with_median, ["sample", "median"], "abs(value - median)", mad=0.5
        )
    )

    # Bins are narrow near the median and widen towards the tails, which bounds the bin count regardless of outliers.
    initial_bin = f"string(floor({bins:d} * atan2(value - median, mad)))"
    binned = values.join(
        broadcast_if_small(initial_estimates.drop("n_values")), "sample"
    ).withColumn("bin", F.expr(initial_bin))
    while True:
        histogram = binned.groupBy("sample", "median", "mad", "bin").agg(
            *alias_columns(
                n="count(*)",
                mean="avg(value)",
                variance="var_pop(value)",
                low="min(value)",
                high="max(value)",
            )
        )
        fits = checkpoint(
            histogram.groupBy("sample").applyInPandas(_fit_histogram, _FIT_SCHEMA)
        )
        bins_to_split = fits.selectExpr("sample", "explode(cut_bins) AS bin")
        if bins_to_split.isEmpty():
            return fits.drop("cut_bins")
        bin_ranges = checkpoint(
            histogram.join(bins_to_split, ["sample", "bin"]).select(
                "sample", "bin", "low", "high"
            )
        )
        refined_bin = F.expr(
            f"concat_ws('/', bin, width_bucket(value, low, high, {bins:d}))"
        )
        refined = binned.join(
            broadcast_if_small(bin_ranges), ["sample", "bin"], "left"
        ).withColumn("bin", refined_bin)
        binned = scratch_table(refined.drop("low", "high"))


def _fit_histogram(bins: pd.DataFrame) -> pd.DataFrame:
    """Run Algorithm A on one calibrator's histogram, recording the bins that straddle a clipping bound."""
    bins = bins.sort_values("low")
    n, mean, variance, low, high = (
        bins[name].to_numpy() for name in ("n", "mean", "variance", "low", "high")
    )
    robust_mean = bins["median"].iloc[0]
    sd = MAD_TO_SD * bins["mad"].iloc[0]
    needs_split = np.zeros(len(bins), dtype=bool)
    for _ in range(MAX_ITERATIONS if sd > 0 else 0):
        lower_bound = robust_mean - CLIP_SDS * sd
        upper_bound = robust_mean + CLIP_SDS * sd
        needs_split |= ((low < lower_bound) & (lower_bound < high)) | (
            (low < upper_bound) & (upper_bound < high)
        )
        clipped = np.clip(mean, lower_bound, upper_bound)
        new_robust_mean = np.average(clipped, weights=n)
        squared_deviation = (clipped - new_robust_mean) ** 2 + np.where(
            clipped == mean, variance, 0.0
        )
        new_sd = CLIPPED_TO_SD * np.sqrt((n * squared_deviation).sum() / (n.sum() - 1))
        delta = max(abs(new_robust_mean - robust_mean), abs(new_sd - sd))
        robust_mean, sd = new_robust_mean, new_sd
        if delta <= TOLERANCE * robust_mean:
            break
    fit = {
        "sample": bins["sample"].iloc[0],
        "n_results": n.sum(),
        "consensus_is": robust_mean,
        "robust_sd": sd,
    }
    return pd.DataFrame([{**fit, "cut_bins": bins["bin"][needs_split].tolist()}])
