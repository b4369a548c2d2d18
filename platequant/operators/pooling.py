"""Pool each sample's replicate wells into one result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY
from platequant.functions.columns import Expression, alias_columns
from platequant.functions.ratios import percent, to_is
from platequant.plans.grouping import WINDOW_GROUPING, Grouping
from platequant.schemas import PLATE_KEY


def aggregate_samples(
    flagged: DataFrame, per: Sequence[str] = PLATE_KEY, **extra_aggs: Expression
) -> DataFrame:
    """Aggregate to one row per plate and sample, with any ``extra_aggs``, even if all its wells are outliers.

    Sums and ``n_kept`` cover non-outlier wells; a null value is summed as 0 but its well is still counted.
    ``first_row``, ``n_wells`` and ``target_mean_all`` cover all wells.
    To analyse variants of a plate side by side, add the variant column to ``per``.
    """
    return flagged.groupBy(*per, "sample").agg(
        *alias_columns(
            first_row="min(row_no)",
            first_kept_row="min(IF(is_outlier, NULL, row_no))",
            n_wells="count(*)",
            n_kept="count_if(NOT is_outlier)",
            target_sum="sum(IF(is_outlier, 0, coalesce(target_conc, 0)))",
            ref_sum="sum(IF(is_outlier, 0, coalesce(ref_conc, 0)))",
            droplets_sum="try_sum(IF(is_outlier, 0, coalesce(droplets, 0)))",
            target_mean_all="avg(target_conc)",
            **extra_aggs,
        )
    )


def pool_samples(
    flagged: DataFrame, per: Sequence[str] = PLATE_KEY, **extra_aggs: Expression
) -> DataFrame:
    """Return the ``aggregate_samples`` rows for samples with at least one non-outlier well."""
    return aggregate_samples(flagged, per, **extra_aggs).where("n_kept > 0")


def pooled_ratio(
    pooled: DataFrame, is_factor: float = DEFAULT_ASSAY.is_factor
) -> DataFrame:
    """Add ``pooled_ratio``, ``pooled_pct`` and ``pooled_is`` from the ratio of the sums (null if ``ref_sum`` is 0)."""
    ratio = F.try_divide("target_sum", "ref_sum")
    pct = percent(ratio)
    return pooled.withColumns(
        {"pooled_ratio": ratio, "pooled_pct": pct, "pooled_is": to_is(pct, is_factor)}
    )


def number_samples(
    pooled: DataFrame, grouping: Grouping = WINDOW_GROUPING
) -> DataFrame:
    """Add ``sample_no``, each sample's 1-based rank within its plate, ordered by first non-outlier well."""
    return grouping.rank(pooled, PLATE_KEY, "first_kept_row", "sample_no")
