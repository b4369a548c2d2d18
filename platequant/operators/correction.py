"""Subtract the negative control's background from each plate's samples.

Each plate has two background values. ``background_mean`` is the mean target concentration over all control wells
and is subtracted once per non-outlier well. ``background_reported`` is the sum over non-outlier control wells
and is the value shown in reports. Both are null if the plate has no non-outlier control well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY
from platequant.functions.columns import alias_columns
from platequant.functions.ratios import clamp_positive, percent, to_is, well_ratio
from platequant.operators.pooling import aggregate_samples
from platequant.plans.grouping import WINDOW_GROUPING, Grouping
from platequant.schemas import PLATE_KEY

# A corrected target within this tolerance of 0 is floating-point error from subtracting a mean from its own sum.
NOISE_COPIES = 1e-6

_BACKGROUNDS = {
    "background_mean": "max(IF(is_control AND n_kept > 0, target_mean_all, NULL))",
    "background_reported": "max(IF(is_control AND n_kept > 0, target_sum, NULL))",
}


def _mark_control(samples: DataFrame, control: str | Column) -> DataFrame:
    return samples.withColumn("is_control", F.col("sample") == control)


def control_background(
    flagged: DataFrame, control: str = DEFAULT_ASSAY.control_name
) -> DataFrame:
    """Return one row per plate with its total and non-outlier control well counts and both background values."""
    # Non-control samples are collapsed into one group, needed only so that plates without a control still appear.
    samples = aggregate_samples(
        flagged.withColumn("sample", F.when(F.col("sample") == control, control))
    )
    counts = {
        "n_control": "sum(IF(is_control, n_wells, 0))",
        "n_control_kept": "sum(IF(is_control, n_kept, 0))",
    }
    return (
        _mark_control(samples, control)
        .groupBy(*PLATE_KEY)
        .agg(*alias_columns(**counts, **_BACKGROUNDS))
    )


def attach_background(
    samples: DataFrame,
    grouping: Grouping = WINDOW_GROUPING,
    *,
    control: str | Column = DEFAULT_ASSAY.control_name,
    per: Sequence[str] = PLATE_KEY,
) -> DataFrame:
    """Add both background values to each sample, per plate or per plate variant if ``per`` has a variant column."""
    return grouping.attach(_mark_control(samples, control), per, **_BACKGROUNDS)


def correct_background(
    samples: DataFrame,
    grouping: Grouping = WINDOW_GROUPING,
    *,
    control: str | Column = DEFAULT_ASSAY.control_name,
    is_factor: float | Column = DEFAULT_ASSAY.is_factor,
    per: Sequence[str] = PLATE_KEY,
) -> DataFrame:
    """Add ``corr_target``, ``corr_pct_ratio``, ``corr_pct_is`` and ``status`` to pooled samples.

    Results below the background are clamped to 0. Samples with target signal but no reference signal get status
    ``ND`` and null percentages. On a plate without a usable control, the status is ``NO_CONTROL`` and all three
    corrected values are null.
    """
    net_target = F.expr("target_sum - n_kept * background_mean")
    status = F.expr("""CASE WHEN _excess IS NULL THEN 'NO_CONTROL'
                WHEN _excess > 0 AND ref_sum = 0 THEN 'ND'
                ELSE 'OK' END""")
    pct = F.when(
        status == "OK", clamp_positive(percent(well_ratio("_excess", "ref_sum")))
    )
    corrected_columns = {
        "corr_target": clamp_positive("_excess"),
        "corr_pct_ratio": pct,
        "corr_pct_is": to_is(pct, is_factor),
        "status": status,
    }
    return (
        attach_background(samples, grouping, control=control, per=per)
        .withColumn(
            "_excess",
            F.when(F.abs(net_target) <= NOISE_COPIES, 0.0).otherwise(net_target),
        )
        .withColumns(corrected_columns)
        .drop("_excess")
    )
