"""Rank plates by anomaly score relative to other plates from the same instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.analysis import analyze_corrected
from platequant.analytics.common import INSTRUMENT_KEY, join_run_log
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.functions.labels import is_low_droplet_count
from platequant.functions.ratios import finite
from platequant.plans.keys import broadcast_if_small
from platequant.plans.quantiles import interpolated_quantiles
from platequant.plans.sequences import place, with_running_aggregates
from platequant.plans.workspace import checkpoint

# A typical plate scores about 3, and about 5% of plates exceed this threshold.
ANOMALY_THRESHOLD = 10.0
_SDS_PER_IQR = 1.349

# Feature name -> (SQL aggregate, minimum standard deviation). Several features are constant across most plates,
# so without the minimum any deviation would give an infinite z-score.
PLATE_FEATURES = {
    "droplet_yield": ("ln(1 + avg(droplets))", 0.03),
    "droplet_scatter": ("try_divide(stddev_samp(droplets), avg(droplets))", 0.02),
    "low_droplet_share": ("avg(int(is_low))", 0.05),
    "outlier_share": ("avg(int(is_outlier))", 0.02),
    "missing_value_share": ("avg(int(target_conc IS NULL OR ref_conc IS NULL))", 0.02),
    "no_reference_share": ("avg(int(ref_conc <= 0))", 0.03),
    "reference_level": ("avg(ln(ref_conc))", 0.05),
    "replicate_scatter": ("avg(IF(pct_mean > 1, pct_sd / pct_mean, NULL))", 0.1),
    "control_signal": ("ln(0.1 + avg(IF(is_control, target_conc, NULL)))", 0.3),
    "blank_signal": ("ln(0.1 + max(IF(is_blank, target_conc, NULL)))", 0.3),
}


def plate_features(
    readings: DataFrame, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Return one row per plate and feature (``trait``) with a finite ``value``. Supports both export formats."""
    flags = {
        "is_low": is_low_droplet_count("droplets", config.min_droplets),
        "is_control": F.col("sample") == config.control_name,
        "is_blank": F.col("sample") == config.blank_name,
    }
    return (
        analyze_corrected(readings, config, by="either")
        .tested.rows()
        .withColumns(flags)
        .groupBy("plate_id")
        .agg(
            *alias_columns(
                **{name: agg_expr for name, (agg_expr, _) in PLATE_FEATURES.items()}
            )
        )
        .unpivot("plate_id", list(PLATE_FEATURES), "trait", "value")
        .where(finite("value").isNotNull())
    )


def anomaly_scores(
    readings: DataFrame, plates: DataFrame, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Return the anomaly score, rank within its instrument and most anomalous feature of each plate in the run log.

    The per-instrument baseline is each feature's median and interquartile range, which are robust to outliers.
    ``anomaly_score`` is the L2 norm of the plate's robust z-scores.
    """
    features = checkpoint(join_run_log(plate_features(readings, config), plates))
    keys = [*INSTRUMENT_KEY, "trait"]
    baselines = interpolated_quantiles(
        features, keys, "value", lower=0.25, usual_value=0.5, upper=0.75
    )
    min_sds = F.create_map(
        *(
            F.lit(item)
            for name, (_, min_sd) in PLATE_FEATURES.items()
            for item in (name, min_sd)
        )
    )
    robust_sd = F.greatest(
        F.expr("upper - lower") / _SDS_PER_IQR, min_sds[F.col("trait")]
    )
    scores = (
        features.join(broadcast_if_small(checkpoint(baselines)), keys)
        .withColumn("z", F.expr("value - usual_value") / robust_sd)
        .groupBy("plate_id", *INSTRUMENT_KEY, "run_at")
        .agg(
            *alias_columns(
                anomaly_score="round(sqrt(sum(z * z)), 6)",
                main="max(struct(abs(z), trait, z, value, usual_value))",
            )
        )
        .withColumn("descending", -F.col("anomaly_score"))
    )
    return with_running_aggregates(
        scores, INSTRUMENT_KEY, ["descending", "plate_id"], place=place()
    ).selectExpr(
        "plate_id",
        "instrument_id",
        "run_at",
        "anomaly_score",
        "place",
        f"anomaly_score > {ANOMALY_THRESHOLD} AS is_unusual",
        "main.trait AS main_trait",
        "main.z AS main_z",
        "main.value AS main_value",
        "main.usual_value AS main_usual_value",
    )
