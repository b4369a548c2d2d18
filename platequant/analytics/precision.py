"""Precision estimates: droplet counting error and variability between replicates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platequant.analytics.common import Z_95, join_run_log
from platequant.functions.columns import alias_columns
from platequant.operators.outliers import kept_wells
from platequant.plans.quantiles import interpolated_quantiles
from platequant.schemas import SAMPLE_KEY

DROPLET_MICROLITRES = 0.00085


def compute_poisson_intervals(
    flagged: DataFrame, droplet_volume: float = DROPLET_MICROLITRES
) -> DataFrame:
    """Compute each sample's percent ratio and 95% Poisson interval from the pooled droplets of its non-outlier wells.

    Each concentration is converted to a fraction of empty droplets. The fractions are pooled and converted back to
    copies per droplet, with the variance derived from the droplet count. No background correction is applied.
    """

    def empty_fraction_sql(conc_col: str) -> str:
        return f"sum(droplets * exp(-{conc_col} * {droplet_volume!r}D)) / sum(double(droplets))"

    def log_variance_sql(empty_col: str) -> str:
        return f"try_divide(1 - {empty_col}, droplets_sum * {empty_col} * ln({empty_col}) * ln({empty_col}))"

    pooled = (
        kept_wells(flagged)
        .where("droplets > 0 AND target_conc >= 0 AND ref_conc >= 0")
        .groupBy(*SAMPLE_KEY)
        .agg(
            *alias_columns(
                n_wells="count(*)",
                droplets_sum="try_sum(droplets)",
                target_empty=empty_fraction_sql("target_conc"),
                ref_empty=empty_fraction_sql("ref_conc"),
            )
        )
    )
    estimates = alias_columns(
        merged_pct="abs(try_divide(100 * ln(target_empty), ln(ref_empty)))",
        margin=f"exp({Z_95} * sqrt({log_variance_sql('target_empty')} + {log_variance_sql('ref_empty')}))",
    )
    return (
        pooled.select(*SAMPLE_KEY, "n_wells", "droplets_sum", *estimates)
        .selectExpr(
            "*", "merged_pct / margin AS pct_low", "merged_pct * margin AS pct_high"
        )
        .drop("margin")
    )


def compute_precision_profile(wells: DataFrame, plates: DataFrame) -> DataFrame:
    """Compute the median and p90 replicate coefficient of variation per instrument and order of magnitude of the mean."""
    samples = (
        wells.groupBy(*SAMPLE_KEY)
        .agg(
            *alias_columns(
                n="count(*)", mean="avg(pct_ratio)", sd="stddev_samp(pct_ratio)"
            )
        )
        .where("n >= 3 AND mean > 0")
        .selectExpr(
            "plate_id", "floor(log10(mean)) AS decade", "try_divide(sd, mean) AS cv"
        )
    )
    group_keys = ["instrument_id", "decade"]
    profile = interpolated_quantiles(
        join_run_log(samples, plates), group_keys, "cv", median_cv=0.5, p90_cv=0.9
    )
    return profile.withColumnRenamed("n_values", "n_groups")
