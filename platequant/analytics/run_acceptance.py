"""Run acceptance based on Westgard rules applied to calibrator results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platequant.analytics.common import (
    INSTRUMENT_KEY,
    RUN_ORDER,
    usable_results,
    join_run_log,
)
from platequant.analytics.consensus import MAD_TO_SD
from platequant.functions.columns import alias_columns
from platequant.plans.keys import KeySet, broadcast_if_small
from platequant.plans.quantiles import interpolated_quantiles
from platequant.plans.sequences import overlapping_blocks
from platequant.plans.workspace import checkpoint
from platequant.sources.tables import write_table

# A rule (n, k) is violated when n consecutive results lie more than k SDs from the median on the same side.
WESTGARD_RULES = {"1_3s": (1, 3), "2_2s": (2, 2), "4_1s": (4, 1), "10_x": (10, 0)}
MIN_RESULTS = 5

_SERIES_KEY = [*INSTRUMENT_KEY, "sample"]


def evaluate_runs(
    summary: DataFrame, calibrators: DataFrame, plates: DataFrame
) -> DataFrame:
    """Label each logged plate that has a usable result as REJECT (rule violated), UNCHECKED (no rule applies) or ACCEPT.

    Each instrument and calibrator pair forms a series in run order, scored against its own median and robust
    standard deviation. Series that are too short or have zero MAD are skipped.
    """
    results = checkpoint(
        join_run_log(
            usable_results(summary).select("plate_id", "sample", "corr_pct_is"), plates
        )
    )
    checks = _flag_rule_violations(
        _compute_z_scores(
            results.join(broadcast_if_small(calibrators.select("sample")), "sample")
        )
    )
    violated_rules = F.concat_ws(
        "|", *(F.when(F.bool_or(rule), rule) for rule in WESTGARD_RULES)
    )
    verdict = "CASE WHEN broken_rules IS NOT NULL THEN 'REJECT' WHEN n_checks = 0 THEN 'UNCHECKED' ELSE 'ACCEPT' END"
    return (
        checks.unionByName(
            results.select("plate_id", *INSTRUMENT_KEY), allowMissingColumns=True
        )
        .groupBy("plate_id", *INSTRUMENT_KEY)
        .agg(
            *alias_columns(
                n_checks="count(z)",
                max_abs_z="max(abs(z))",
                broken_rules=F.nullif(violated_rules, F.lit("")),
            )
        )
        .withColumn("verdict", F.expr(verdict))
    )


def hold_rejected_runs(
    summary: DataFrame, calibrators: DataFrame, plates: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the ``verdicts`` table, and write all results from rejected plates to the ``held`` table."""
    summary = checkpoint(summary)
    verdicts = write_table(
        evaluate_runs(summary, calibrators, plates), f"{output_dir}/verdicts"
    )
    write_table(
        KeySet(verdicts.where("verdict = 'REJECT'").select("plate_id")).keep(summary),
        f"{output_dir}/held",
    )
    return verdicts


def _compute_z_scores(results: DataFrame) -> DataFrame:
    def with_median(df: DataFrame, value_expr: str, output_col: str) -> DataFrame:
        medians = interpolated_quantiles(
            df, _SERIES_KEY, value_expr, **{output_col: 0.5}
        ).where(f"n_values >= {MIN_RESULTS}")
        return df.join(
            broadcast_if_small(checkpoint(medians.drop("n_values"))), _SERIES_KEY
        )

    with_stats = with_median(
        with_median(results, "corr_pct_is", "median"),
        "abs(corr_pct_is - median)",
        "mad",
    )
    return with_stats.where("mad > 0").withColumn(
        "z", F.expr("corr_pct_is - median") / (MAD_TO_SD * F.col("mad"))
    )


def _flag_rule_violations(scores: DataFrame) -> DataFrame:
    """Add a boolean column per rule that is true when the result completes a sequence violating that rule."""
    series_window = Window.partitionBy(*_SERIES_KEY, "block").orderBy("place")
    violation_flags = {
        rule: F.abs(
            F.expr(f"sum(IF(abs(z) > {sds}, sign(z), 0))").over(
                series_window.rowsBetween(1 - length, 0)
            )
        )
        == length
        for rule, (length, sds) in WESTGARD_RULES.items()
    }
    max_length = max(length for length, _ in WESTGARD_RULES.values())
    return (
        overlapping_blocks(scores, _SERIES_KEY, RUN_ORDER, max_length - 1)
        .withColumns(violation_flags)
        .where("NOT is_lead_in")
    )
