"""Standard-deviation outlier test for excluding replicate wells from a sample's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY
from platequant.plans.grouping import WINDOW_GROUPING, Grouping
from platequant.schemas import SAMPLE_KEY

# A well exactly on the threshold is an outlier. Narrowing the band by far less than any real difference
# makes that case independent of floating-point error, and therefore of summation order.
_BAND_MARGIN = 1 - 1e-12


def replicate_stats(
    wells: DataFrame, grouping: Grouping = WINDOW_GROUPING, *, of: str = "pct_ratio"
) -> DataFrame:
    """Add per-sample ``n_replicates``, ``pct_mean`` and ``pct_sd`` over the non-null values of column ``of``.

    The standard deviation uses divisor n - 1. It is null for a single well and exactly 0 if all wells are equal.
    """
    stats = grouping.attach(
        wells,
        SAMPLE_KEY,
        n_replicates=F.count(of),
        pct_mean=F.avg(of),
        pct_sd=F.stddev_samp(of),
        _least=F.min(of),
        _greatest=F.max(of),
    )
    exact_sd = F.expr("IF(n_replicates > 1 AND _least = _greatest, 0, pct_sd)")
    return stats.withColumn("pct_sd", exact_sd).drop("_least", "_greatest")


def is_outlier(k: float | Column) -> Column:
    """Return a predicate for ratios that are non-zero and not strictly within ``k`` standard deviations of the mean.

    Requires the columns added by ``replicate_stats``. For a single well or identical replicates, the standard
    deviation is null or 0, so every non-zero ratio is an outlier.
    """
    within_band = F.expr("abs(pct_ratio - pct_mean)") < F.expr("pct_sd") * (
        k * _BAND_MARGIN
    )
    return F.when(within_band, False).otherwise(F.expr("pct_ratio != 0"))


def flag_outliers(
    wells: DataFrame,
    grouping: Grouping = WINDOW_GROUPING,
    *,
    k: float | Column = DEFAULT_ASSAY.outlier_sds,
) -> DataFrame:
    """Add replicate statistics, ``pct_band`` (``k * pct_sd``) and ``is_outlier``. The test is not iterative."""
    return replicate_stats(wells, grouping).withColumns(
        {"pct_band": F.expr("pct_sd") * k, "is_outlier": is_outlier(k)}
    )


def kept_wells(flagged: DataFrame) -> DataFrame:
    """Return the wells that pass the outlier test."""
    return flagged.where("NOT is_outlier")
