"""Recall analysis: trace plate QC failures to the released patient results they affect."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.analysis import analyze_corrected
from platequant.analytics.common import usable_results
from platequant.analytics.contamination import (
    build_control_chart,
    find_plates_in_episodes,
)
from platequant.analytics.run_acceptance import evaluate_runs
from platequant.analytics.specimens import classify_response_level, with_run_time
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.operators.channels import tag_channels
from platequant.operators.pairing import mispaired_wells
from platequant.plans.plates import apply_per_plate
from platequant.plans.workspace import scratch_table
from platequant.schemas import SAMPLE_KEY

RECALL_REASONS = ("MISPAIRED", "CONTAMINATION", "BACKGROUND", "CALIBRATOR")


def audit_results(
    readings: DataFrame,
    calibrators: DataFrame,
    plates: DataFrame,
    config: AssayConfig = DEFAULT_ASSAY,
) -> DataFrame:
    """Return every usable result with its pipe-delimited recall ``reasons``, which are null if all checks pass.

    MISPAIRED: a well of the sample or its background control was paired with another well's target reading, or none.
    CONTAMINATION: the plate is in a contamination episode. BACKGROUND: its control is HIGH on the instrument's
    control chart. CALIBRATOR: its run is rejected. A check that cannot be evaluated for a plate counts as passed.
    """
    summary = analyze_corrected(readings, config).summary
    results = scratch_table(
        usable_results(summary).select(*SAMPLE_KEY, "corr_pct_is", "ref_sum", "status")
    )
    wells = apply_per_plate(tag_channels(readings, config=config), mispaired_wells)
    mispaired = scratch_table(wells.select(*SAMPLE_KEY).distinct())
    failed_plates = (
        mispaired.where(F.col("sample") == config.control_name),
        find_plates_in_episodes(readings, plates, config),
        build_control_chart(readings, plates, config).where("state = 'HIGH'"),
        evaluate_runs(results, calibrators, plates).where("verdict = 'REJECT'"),
    )
    findings = (
        df.select("plate_id", F.lit(reason).alias("reason"))
        for reason, df in zip(RECALL_REASONS, failed_plates)
    )
    faults_by_plate = (
        reduce(DataFrame.union, findings)
        .groupBy("plate_id")
        .agg(*alias_columns(faults="collect_set(reason)"))
    )

    conditions = {
        reason: F.array_contains("faults", reason) for reason in RECALL_REASONS
    }
    conditions["MISPAIRED"] |= F.col("is_mispaired")
    reasons = F.nullif(
        F.concat_ws(
            "|",
            *(F.when(condition, reason) for reason, condition in conditions.items()),
        ),
        F.lit(""),
    )
    return (
        results.join(
            mispaired.selectExpr("*", "true AS is_mispaired"), list(SAMPLE_KEY), "left"
        )
        .join(faults_by_plate, "plate_id", "left")
        .select(*SAMPLE_KEY, "corr_pct_is", *alias_columns(reasons=reasons))
    )


def build_recall_list(
    audited: DataFrame, specimens: DataFrame, plates: DataFrame
) -> DataFrame:
    """List specimens whose released result failed the audit, with their latest valid result and the ``action`` to take.

    The action is RETEST if there is no valid result, CONFIRM if it has the same response level, and AMEND otherwise.
    """
    # Aggregate to one row per sample name before the join to avoid skew from controls, which are on every plate.
    latest_result = "max(struct(run_at, plate_id, corr_pct_is, reasons))"
    flagged_samples = (
        with_run_time(audited, plates)
        .groupBy("sample")
        .agg(
            *alias_columns(
                released=latest_result,
                sound=f"{latest_result} FILTER (WHERE reasons IS NULL)",
            )
        )
        .where("released.reasons IS NOT NULL")
    )
    level = classify_response_level("released.corr_pct_is")
    new_level = classify_response_level("sound.corr_pct_is")
    has_valid_result = F.col("sound").isNotNull()
    return specimens.join(flagged_samples, "sample").select(
        "sample",
        "patient_id",
        *alias_columns(
            plate_id="released.plate_id",
            pct_is="released.corr_pct_is",
            response_level=level,
            reasons="released.reasons",
            new_plate_id="sound.plate_id",
            new_pct_is="sound.corr_pct_is",
            new_response_level=F.when(has_valid_result, new_level),
            action=F.when(~has_valid_result, "RETEST")
            .when(level == new_level, "CONFIRM")
            .otherwise("AMEND"),
        ),
    )
