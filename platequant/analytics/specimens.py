"""Specimen-level analytics: released results, reruns, turnaround times and reconciliation with the specimen registry."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platequant.analysis import CorrectedAnalysis
from platequant.analytics.common import (
    IS_USABLE,
    RUN_ORDER,
    filter_registered_specimens,
    usable_results,
    with_site,
)
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import Expression, as_column, alias_columns
from platequant.functions.labels import month_label
from platequant.operators.pooling import aggregate_samples
from platequant.plans.quantiles import interpolated_quantiles
from platequant.plans.sequences import previous_row, with_running_aggregates
from platequant.plans.workspace import checkpoint
from platequant.schemas import SAMPLE_KEY

# Molecular response levels and their inclusive upper bounds, in percent on the International Scale.
RESPONSE_LEVELS = {
    "UNDETECTED": 0.0,
    "MR4.5": 0.0032,
    "MR4": 0.01,
    "MR3": 0.1,
    "MR2": 1.0,
    "MR1": 10.0,
}

# 2**14 HyperLogLog registers give a relative standard error of 0.8%.
_SKETCH_BITS = 14


def classify_response_level(pct_is: Expression) -> Column:
    """Return the deepest molecular response level that a result reaches, or ``NONE``."""
    pct_is = as_column(pct_is)
    return F.coalesce(
        *(F.when(pct_is <= bound, level) for level, bound in RESPONSE_LEVELS.items()),
        F.lit("NONE"),
    )


def with_run_time(results: DataFrame, plates: DataFrame) -> DataFrame:
    """Add ``run_at``. It is null for plates missing from the run log, so those sort first."""
    return results.join(plates.select("plate_id", "run_at"), "plate_id", "left")


def get_released_results(
    summary: DataFrame, specimens: DataFrame, plates: DataFrame
) -> DataFrame:
    """Return the latest usable result and its response level for each registered specimen."""
    # Aggregate to one row per sample before the join to avoid skew from the controls, which are on every plate.
    latest_results = (
        with_run_time(usable_results(summary), plates)
        .groupBy("sample")
        .agg(
            *alias_columns(
                n_results="count(*)",
                latest="max(struct(run_at, plate_id, corr_pct_is))",
            )
        )
    )
    return specimens.join(latest_results, "sample").select(
        "sample",
        "patient_id",
        "collected_at",
        "latest.plate_id",
        "n_results",
        *alias_columns(
            pct_is="latest.corr_pct_is",
            response_level=classify_response_level("latest.corr_pct_is"),
        ),
    )


def compare_reruns(
    summary: DataFrame, specimens: DataFrame, plates: DataFrame
) -> DataFrame:
    """Compare each usable rerun of a registered specimen with its previous usable result."""
    runs = with_run_time(usable_results(summary), plates).selectExpr(
        "sample", *RUN_ORDER, "corr_pct_is AS pct_is"
    )
    results = checkpoint(filter_registered_specimens(checkpoint(runs), specimens))
    return (
        with_running_aggregates(
            results, ["sample"], RUN_ORDER, before=previous_row("plate_id", "pct_is")
        )
        .where("before IS NOT NULL")
        .selectExpr(
            "sample",
            "plate_id",
            "before.plate_id AS previous_plate_id",
            "pct_is",
            "before.pct_is AS previous_pct_is",
            "IF(pct_is > 0, try_divide(pct_is, before.pct_is), NULL) AS fold_change",
            "(pct_is > 0) = (before.pct_is > 0) AS same_call",
        )
    )


def build_rerun_worklist(
    analysis: CorrectedAnalysis, specimens: DataFrame, plates: DataFrame
) -> DataFrame:
    """Return registered specimens that were run but have no usable result, with the latest failure reason."""
    failure_reason_expr = f"""CASE WHEN n_kept = 0 THEN 'ALL_OUTLIERS'
                       WHEN status = 'NO_CONTROL' THEN 'NO_CONTROL'
                       WHEN NOT ({IS_USABLE}) THEN 'NO_REFERENCE' END"""
    attempts = analysis.flagged.map(
        lambda wells, grouping: analysis.correct(aggregate_samples(wells), grouping)
    ).rows()
    failed_samples = (
        with_run_time(
            attempts.select(*SAMPLE_KEY, *alias_columns(reason=failure_reason_expr)),
            plates,
        )
        .groupBy("sample")
        .agg(
            *alias_columns(
                n_attempts="count(*)",
                n_failed="count(reason)",
                latest="max(struct(run_at, plate_id, reason))",
            )
        )
        .where("n_failed = n_attempts")
    )
    return specimens.join(failed_samples, "sample").select(
        "sample",
        "patient_id",
        "n_attempts",
        "latest.plate_id",
        "latest.run_at",
        "latest.reason",
    )


def compute_turnaround_times(
    summary: DataFrame, specimens: DataFrame, plates: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compute the median and 90th percentile of hours from collection to first usable run, per site and month.

    Specimens whose collection time is missing or later than that run are excluded.
    """
    first_runs = (
        usable_results(summary)
        .join(with_site(plates, instruments), "plate_id")
        .groupBy("sample")
        .agg(*alias_columns(first="min(struct(run_at, plate_id, site))"))
    )
    turnarounds = (
        first_runs.join(specimens, "sample")
        .where("collected_at <= first.run_at")
        .select(
            "first.site",
            "first.run_at",
            "collected_at",
            *alias_columns(run_month=month_label("first.run_at")),
        )
    )
    hours_expr = "bigint(run_at - collected_at) / 3600"
    quantiles = interpolated_quantiles(
        turnarounds, ["site", "run_month"], hours_expr, median_hours=0.5, p90_hours=0.9
    )
    return quantiles.withColumnRenamed("n_values", "n_specimens")


def reconcile_sample_names(
    readings: DataFrame,
    specimens: DataFrame,
    calibrators: DataFrame,
    config: AssayConfig = DEFAULT_ASSAY,
) -> DataFrame:
    """Return specimens that were never run (NOT_RUN) and unregistered sample names found on plates.

    An unregistered name is a NEAR_MATCH, with a suggestion, if it matches a known name after trimming spaces
    and uppercasing ASCII letters. Otherwise it is UNKNOWN.
    """
    control_names = F.explode(
        F.array(F.lit(config.control_name), F.lit(config.blank_name))
    ).alias("sample")
    non_specimens = calibrators.select("sample").unionByName(
        readings.sparkSession.range(1).select(control_names)
    )
    known_names = specimens.selectExpr("sample", "true AS is_specimen").unionByName(
        non_specimens.selectExpr("sample", "false AS is_specimen")
    )
    normalized_name = F.translate(
        F.trim("sample"), string.ascii_lowercase, string.ascii_uppercase
    ).alias("spelling")
    suggestions = known_names.groupBy(normalized_name).agg(
        *alias_columns(suggestion="min(sample)")
    )

    used_names = (
        readings.where("sample IS NOT NULL")
        .groupBy("sample")
        .agg(*alias_columns(n_plates="count(DISTINCT plate_id)"))
    )
    status_expr = "CASE WHEN is_specimen THEN 'NOT_RUN' WHEN suggestion IS NULL THEN 'UNKNOWN' ELSE 'NEAR_MATCH' END"
    return (
        used_names.join(known_names, "sample", "full")
        .where("is_specimen IS NULL OR (is_specimen AND n_plates IS NULL)")
        .select("*", normalized_name)
        .join(suggestions, "spelling", "left")
        .select(
            "sample",
            *alias_columns(
                status=status_expr,
                suggestion="IF(is_specimen, NULL, suggestion)",
                n_plates="coalesce(n_plates, 0)",
            ),
        )
    )


def estimate_patients_tested(
    readings: DataFrame, specimens: DataFrame, plates: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Estimate distinct specimen and patient counts per site and month, plus an ``all`` rollup per site."""
    runs = with_site(plates, instruments).select(
        "plate_id", "site", *alias_columns(run_month=month_label("run_at"))
    )
    tested_samples = (
        readings.select(*SAMPLE_KEY)
        .distinct()
        .join(runs, "plate_id")
        .drop("plate_id")
        .distinct()
    )
    monthly_sketches = (
        tested_samples.join(specimens, "sample")
        .groupBy("site", "run_month")
        .agg(
            *alias_columns(
                # Hash the sample name because the HLL sketch ignores empty strings.
                specimens=f"hll_sketch_agg(xxhash64(sample), {_SKETCH_BITS})",
                patients=f"hll_sketch_agg(patient_id, {_SKETCH_BITS})",
            )
        )
    )
    return (
        monthly_sketches.withColumn(
            "run_month", F.expr("explode(array(run_month, 'all'))")
        )
        .groupBy("site", "run_month")
        .agg(
            *alias_columns(
                n_specimens="hll_sketch_estimate(hll_union_agg(specimens))",
                n_patients="hll_sketch_estimate(hll_union_agg(patients))",
            )
        )
    )
