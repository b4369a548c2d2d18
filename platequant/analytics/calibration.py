"""Calibration metrics: recovery of assigned calibrator levels, and background signal in negative controls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platequant.analytics.common import (
    Z_95,
    get_target_readings,
    usable_results,
    with_site,
)
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.functions.ratios import finite
from platequant.plans.linear import solve_positive_definite
from platequant.plans.quantiles import discrete_quantiles
from platequant.plans.workspace import checkpoint


def calibrator_results(
    summary: DataFrame, calibrators: DataFrame, plates: DataFrame
) -> DataFrame:
    """Return calibrator results from logged plates with positive (log-transformable) measured and assigned levels."""
    valid_calibrators = calibrators.where(finite("assigned_is") > 0)
    return (
        usable_results(summary)
        .where("corr_pct_is > 0")
        .join(valid_calibrators, "sample")
        .join(plates, "plate_id")
    )


def compute_conversion_factors(
    summary: DataFrame,
    calibrators: DataFrame,
    plates: DataFrame,
    instruments: DataFrame,
    config: AssayConfig = DEFAULT_ASSAY,
) -> DataFrame:
    """Compute the International Scale factor per site and year as the geometric mean of assigned / measured percent.

    ``agreement_low`` and ``agreement_high`` are the 95% limits of agreement for factors implied by individual results.
    """
    log_factor = "ln(assigned_is / corr_pct_ratio)"
    return (
        calibrator_results(summary, calibrators, with_site(plates, instruments))
        .groupBy("site", *alias_columns(run_year="bigint(year(run_at))"))
        .agg(
            *alias_columns(
                n_results="count(*)",
                is_factor=f"exp(avg({log_factor}))",
                margin=f"exp({Z_95} * stddev_samp({log_factor}))",
            )
        )
        .withColumns(
            {
                "agreement_low": F.expr("is_factor / margin"),
                "agreement_high": F.expr("is_factor * margin"),
                "fold_from_default": F.col("is_factor") / config.is_factor,
            }
        )
        .drop("margin")
    )


def fit_linearity(
    summary: DataFrame, calibrators: DataFrame, plates: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of log10 measured on log10 assigned level per instrument. The ideal slope is 1."""
    return (
        calibrator_results(summary, calibrators, plates)
        .selectExpr(
            "instrument_id",
            "assigned_is",
            "log10(assigned_is) AS x",
            "log10(corr_pct_is) AS y",
        )
        .groupBy("instrument_id")
        .agg(
            *alias_columns(
                n_results="count(*)",
                n_levels="count(DISTINCT assigned_is)",
                slope="regr_slope(y, x)",
                intercept="regr_intercept(y, x)",
                r_squared="IF(min(y) < max(y), regr_r2(y, x), NULL)",
            )
        )
        .where("n_results >= 3 AND n_levels >= 2")
    )


def fit_instrument_lot_effects(
    summary: DataFrame, calibrators: DataFrame, plates: DataFrame
) -> DataFrame:
    """Decompose calibrator bias into a fold change per instrument and per reagent lot.

    The mean-centred log bias is fitted by ridge regression with penalty 1. The solution is unique even for
    unbalanced designs, and requires only a count and a sum per instrument and lot.
    """
    group_stats = checkpoint(
        calibrator_results(summary, calibrators, plates.where("lot IS NOT NULL"))
        .groupBy("instrument_id", "lot")
        .agg(
            *alias_columns(
                n_results="count(*)", log_bias="sum(ln(corr_pct_is / assigned_is))"
            )
        )
        .selectExpr(
            "*",
            "concat('instrument ', instrument_id) AS instrument_term",
            "concat('lot ', lot) AS lot_term",
        )
    )
    mean = group_stats.selectExpr(
        "coalesce(sum(log_bias) / sum(n_results), 0)"
    ).first()[0]
    terms = "explode(array(instrument_term, lot_term))"
    normal_equations = (
        group_stats.select(
            "n_results",
            *alias_columns(
                excess=group_stats.log_bias - group_stats.n_results * mean,
                i=terms,
                j=terms,
            ),
        )
        .groupBy("i", "j")
        .agg(*alias_columns(a="sum(n_results) + IF(i = j, 1D, 0D)", b="sum(excess)"))
    )
    effects = solve_positive_definite(normal_equations)
    return (
        group_stats.join(
            effects.toDF("instrument_term", "instrument_effect"), "instrument_term"
        )
        .join(effects.toDF("lot_term", "lot_effect"), "lot_term")
        .select(
            "instrument_id",
            "lot",
            "n_results",
            *alias_columns(
                instrument_fold="exp(instrument_effect)",
                lot_fold="exp(lot_effect)",
                expected_fold=F.exp(F.expr("instrument_effect + lot_effect") + mean),
            ),
        )
    )


def compute_limit_of_detection(
    summary: DataFrame,
    calibrators: DataFrame,
    plates: DataFrame,
    hit_pct: int = 95,
    min_results: int = 20,
) -> DataFrame:
    """Compute the target detection rate per reagent lot and assigned calibrator level.

    A lot's ``detection_limit`` is the lowest level with at least ``min_results`` results such that it and all
    higher levels have a detection rate of at least ``hit_pct`` percent, or null if no level qualifies.
    """
    levels = (
        usable_results(summary)
        .join(calibrators.where(finite("assigned_is") > 0), "sample")
        .join(plates.where("lot IS NOT NULL"), "plate_id")
        .groupBy("lot", "assigned_is")
        .agg(
            *alias_columns(n_results="count(*)", n_detected="count_if(corr_pct_is > 0)")
        )
    )
    # After aggregation, each lot's window partition has at most one row per calibrator.
    lot_window = Window.partitionBy("lot")
    meets_hit_rate = levels.n_detected * 100 >= levels.n_results * hit_pct
    is_reliable = F.bool_and(meets_hit_rate).over(
        lot_window.orderBy(F.desc("assigned_is"))
    )
    limit = F.expr(
        f"min(IF(is_reliable AND n_results >= {min_results:d}, assigned_is, NULL))"
    ).over(lot_window)
    return levels.withColumn("is_reliable", is_reliable).select(
        *levels.columns,
        *alias_columns(detected_share="n_detected / n_results", detection_limit=limit),
    )


def compute_limit_of_blank(
    readings: DataFrame, plates: DataFrame, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Compute the positive rate and 95th percentile of target concentration in control wells, per reagent lot."""
    lots = plates.where("lot IS NOT NULL").select("plate_id", "lot")
    controls = checkpoint(
        get_target_readings(readings, config.control_name, config)
        .distinct()
        .join(lots, "plate_id")
    )
    lot_stats = controls.groupBy("lot").agg(
        *alias_columns(
            n_plates="count(DISTINCT plate_id)",
            n_readings="count(*)",
            positive_share="count_if(conc > 0) / count(*)",
            mean_conc="avg(conc)",
        )
    )
    return lot_stats.join(
        discrete_quantiles(controls, ["lot"], "conc", blank_limit=0.95).drop(
            "n_values"
        ),
        "lot",
    )
