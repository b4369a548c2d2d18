"""Audits that compare results for the same plates across current, legacy and alternative analysis methods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.analysis import CorrectedAnalysis, UncorrectedAnalysis
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.functions.labels import is_low_droplet_count
from platequant.functions.ratios import percent, to_is
from platequant.operators.outliers import is_outlier, replicate_stats
from platequant.operators.pooling import pool_samples
from platequant.plans.grouping import Grouping
from platequant.plans.plates import Plates
from platequant.schemas import PLATE_KEY, SAMPLE_KEY


def compare_methods(
    readings: DataFrame, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Join the uncorrected and corrected results per sample and label which methods detect the target."""
    plates = Plates.of(readings)
    uncorrected = UncorrectedAnalysis(plates, config, by="target").summary.selectExpr(
        *SAMPLE_KEY, "status AS old_status", "pct_ratio AS old_pct_ratio"
    )
    corrected = CorrectedAnalysis(plates, config, by="dye").summary.selectExpr(
        *SAMPLE_KEY,
        "status AS new_status",
        "corr_pct_ratio AS new_pct_ratio",
        "corr_pct_is AS new_pct_is",
    )
    outcome = """CASE WHEN old_status != 'OK' OR new_status != 'OK' THEN 'NOT_COMPARABLE'
                      WHEN old_pct_ratio > 0 THEN IF(new_pct_ratio > 0, 'BOTH', 'OLD_ONLY')
                      ELSE IF(new_pct_ratio > 0, 'NEW_ONLY', 'NEITHER') END"""
    return uncorrected.join(corrected, list(SAMPLE_KEY)).withColumn(
        "outcome", F.expr(outcome)
    )


def find_denominator_swaps(analysis: CorrectedAnalysis) -> DataFrame:
    """Find results that are wrong when target and reference sums are matched by position instead of by sample.

    Legacy reports ordered target sums by each sample's first well and reference sums by its first non-outlier well.
    When an outlier made the two orders differ, a sample was divided by another sample's reference sum.
    """

    def find_swapped_pairs(flagged: DataFrame, grouping: Grouping) -> DataFrame:
        samples = analysis.correct(pool_samples(flagged), grouping).where(
            "status != 'NO_CONTROL'"
        )
        samples = grouping.rank(samples, PLATE_KEY, "first_row", "target_place")
        samples = grouping.rank(samples, PLATE_KEY, "first_kept_row", "ref_place")
        # Explode each misaligned sample to both of its ranks, so grouping by rank pairs up the mismatched samples.
        return (
            samples.where("target_place != ref_place")
            .selectExpr("*", "explode(array(target_place, ref_place)) AS place")
            .groupBy("plate_id", "place")
            .agg(
                *alias_columns(
                    own="max(IF(place = target_place, struct(sample, ref_sum, corr_target, corr_pct_is), NULL))",
                    other="max(IF(place = ref_place, struct(sample, ref_sum), NULL))",
                )
            )
        )

    swapped_ratio = "IF(other.ref_sum > 0, own.corr_target / other.ref_sum, NULL)"
    return (
        analysis.flagged.map(find_swapped_pairs)
        .rows()
        .select(
            "plate_id",
            *alias_columns(
                sample="own.sample",
                other_sample="other.sample",
                ref_sum="own.ref_sum",
                other_ref_sum="other.ref_sum",
                corr_pct_is="own.corr_pct_is",
                swapped_pct_is=to_is(percent(swapped_ratio), analysis.config.is_factor),
            ),
        )
    )


def compute_low_droplet_exclusion_impact(analysis: CorrectedAnalysis) -> DataFrame:
    """Compare each sample's standard result with a strict one that excludes low-droplet wells right after pairing."""
    config = analysis.config
    variant_key = (*PLATE_KEY, "is_strict")

    def analyze_variants(flagged: DataFrame, grouping: Grouping) -> DataFrame:
        with_low_flag = flagged.withColumn(
            "is_low", is_low_droplet_count("droplets", config.min_droplets)
        )
        strict_stats = replicate_stats(
            with_low_flag.selectExpr("*", "IF(is_low, NULL, pct_ratio) AS pct"),
            grouping,
            of="pct",
        )
        # The strict variant excludes low-droplet wells from sums and means, but keeps their rows for counting.
        is_excluded = F.col("is_low") | is_outlier(config.outlier_sds)
        variant_columns = {
            "is_outlier": F.when(F.col("is_strict"), is_excluded).otherwise(
                F.col("is_outlier")
            ),
            "target_conc": F.expr("IF(is_strict AND is_low, NULL, target_conc)"),
        }
        wells = strict_stats.selectExpr(
            "*", "explode(array(false, true)) AS is_strict"
        ).withColumns(variant_columns)
        samples = pool_samples(wells, variant_key, n_low="count_if(is_low)")
        return analysis.correct(samples, grouping, variant_key)

    return (
        analysis.flagged.map(analyze_variants)
        .rows()
        .groupBy(*SAMPLE_KEY, "n_low")
        .agg(
            *alias_columns(
                status="max(IF(is_strict, NULL, status))",
                pct_is="max(IF(is_strict, NULL, corr_pct_is))",
                strict_status="max(IF(is_strict, status, NULL))",
                strict_pct_is="max(IF(is_strict, corr_pct_is, NULL))",
            )
        )
    )
