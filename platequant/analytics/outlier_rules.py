"""Alternatives to the single-pass 2-SD outlier test: threshold sweeps, a MAD-based rule and iterative removal."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY
from platequant.functions.columns import alias_columns
from platequant.operators.outliers import is_outlier, replicate_stats
from platequant.plans.grouping import WINDOW_GROUPING, Grouping
from platequant.plans.plates import Plates, max_rows_per_task
from platequant.plans.workspace import scratch_table
from platequant.schemas import ROW_KEY, SAMPLE_KEY

SWEEP_SD_MULTIPLIERS = (1.75, 2.0, 2.25, 2.5, 3.0)

# Scale factor and recommended cutoff for the Iglewicz-Hoaglin modified z-score.
MAD_TO_Z = 0.6745
MAX_ROBUST_Z = 3.5

# Consecutive tests reuse the same sort, so run several per pass before filtering out converged samples.
_TESTS_PER_PASS = 3


def sweep_outlier_thresholds(
    wells: Plates, sd_multipliers: Sequence[float] = SWEEP_SD_MULTIPLIERS
) -> DataFrame:
    """Count outlier wells, affected samples and fully excluded samples per SD multiplier ``k`` and replicate count."""
    trials = F.array(
        *(
            F.struct(
                *alias_columns(k=F.lit(float(k)), n_outliers=F.count_if(is_outlier(k)))
            )
            for k in sd_multipliers
        )
    )
    return (
        wells.map(replicate_stats)
        .rows()
        .groupBy(*SAMPLE_KEY, "n_replicates")
        .agg(trials.alias("trials"))
        .selectExpr("n_replicates", "inline(trials)")
        .groupBy("k", "n_replicates")
        .agg(
            *alias_columns(
                n_groups="count(*)",
                n_outliers="sum(n_outliers)",
                n_groups_hit="count_if(n_outliers > 0)",
                n_groups_lost="count_if(n_outliers = n_replicates)",
            )
        )
    )


def find_robust_outliers(wells: Plates, max_z: float = MAX_ROBUST_Z) -> DataFrame:
    """Find non-zero outlier wells by modified z-score, using each sample's median and median absolute deviation.

    The 2-SD test cannot flag anything with five or fewer replicates, whereas this rule needs only three.
    """

    def add_robust_stats(df: DataFrame, grouping: Grouping) -> DataFrame:
        df = grouping.attach(df, SAMPLE_KEY, n_replicates="count(*)")
        df = grouping.attach_median(df, SAMPLE_KEY, "pct_ratio", "median_pct")
        return grouping.attach_median(
            df, SAMPLE_KEY, "abs(pct_ratio - median_pct)", "mad"
        )

    robust_z = f"try_divide({MAD_TO_Z} * (pct_ratio - median_pct), mad)"
    return (
        wells.map(add_robust_stats)
        .rows()
        .select(
            *ROW_KEY,
            "well",
            "sample",
            "n_replicates",
            "pct_ratio",
            "median_pct",
            "mad",
            *alias_columns(robust_z=robust_z),
        )
        .where(
            F.expr("n_replicates >= 3 AND pct_ratio != 0") & (F.abs("robust_z") > max_z)
        )
    )


def remove_outliers_iteratively(
    wells: Plates, k: float = DEFAULT_ASSAY.outlier_sds
) -> DataFrame:
    """Repeat the outlier test on the remaining wells until convergence. ``removed_in_round`` is null for retained wells.

    Only samples with a well removed in the latest round enter the next pass, so the working set shrinks quickly.
    """
    remaining_pct = F.expr("IF(removed_in_round IS NULL, pct_ratio, NULL)")
    outlier_condition = is_outlier(k)

    def run_round(df: DataFrame, grouping: Grouping, round_no: int) -> DataFrame:
        stats = replicate_stats(
            df.withColumn("remaining_pct", remaining_pct), grouping, of="remaining_pct"
        )
        removed_in_round = F.coalesce(
            "removed_in_round", F.when(outlier_condition, round_no)
        )
        return stats.select(
            *ROW_KEY,
            "sample",
            "pct_ratio",
            *alias_columns(removed_in_round=removed_in_round),
        )

    def run_until_converged(df: DataFrame, grouping: Grouping) -> DataFrame:
        active = df.withColumn("removed_in_round", F.lit(None).cast("bigint"))
        converged, round_no = [], 0
        while True:
            for _ in range(_TESTS_PER_PASS):
                round_no += 1
                active = run_round(active, grouping, round_no)
            has_new_outlier = f"any(removed_in_round <=> {round_no})"
            tested = scratch_table(
                grouping.attach(
                    active, SAMPLE_KEY, n_wells="count(*)", goes_on=has_new_outlier
                )
            )
            converged.append(tested.where("NOT goes_on").drop("n_wells", "goes_on"))
            active = tested.where("goes_on")
            max_group_size = active.agg(F.max("n_wells")).first()[0]
            if max_group_size is None:
                return reduce(DataFrame.unionByName, converged)
            if max_group_size <= max_rows_per_task(df.sparkSession):
                grouping = WINDOW_GROUPING

    return wells.map(run_until_converged).rows()
