"""Instrument health metrics computed from each instrument's full history of raw measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.analytics.common import IS_VALID_WELL, join_run_log
from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.columns import alias_columns
from platequant.functions.labels import is_low_droplet_count
from platequant.operators.channels import split_channels, tag_channels
from platequant.plans.grouping import Grouping
from platequant.plans.plates import apply_per_plate
from platequant.schemas import PLATE_KEY, ROW_KEY

# Accuracy for percentile_approx. The relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

_METRIC_EXPRS = {
    "droplets": "IF(is_ref, double(droplets), NULL)",
    "ref_conc": "IF(is_ref, conc, NULL)",
    "target_conc": "IF(is_ref, NULL, conc)",
}


def compute_position_effects(
    readings: DataFrame, plates: DataFrame, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Compute droplet yield per instrument and well position. ``relative_yield`` is normalised by the plate mean."""

    def with_plate_mean(df: DataFrame, grouping: Grouping) -> DataFrame:
        refs, _ = split_channels(df, "either", config)
        droplet_counts = refs.where(f"droplets IS NOT NULL AND {IS_VALID_WELL}").select(
            *ROW_KEY, "well", "droplets"
        )
        counts_with_mean = grouping.attach(
            grouping.distinct(droplet_counts), PLATE_KEY, level="avg(droplets)"
        )
        return join_run_log(counts_with_mean.where("level > 0"), plates)

    return (
        apply_per_plate(readings, with_plate_mean)
        .groupBy("instrument_id", "well")
        .agg(
            *alias_columns(
                n_readings="count(*)",
                mean_droplets="avg(droplets)",
                low_share=F.avg(
                    is_low_droplet_count("droplets", config.min_droplets).cast("int")
                ),
                relative_yield="avg(droplets / level)",
            )
        )
    )


def compute_approx_quantiles(
    readings: DataFrame, plates: DataFrame, config: AssayConfig = DEFAULT_ASSAY
) -> DataFrame:
    """Compute approximate 5th, 50th and 95th percentiles of droplet counts and both concentrations per instrument."""

    def deduplicate_and_join_run_log(df: DataFrame, grouping: Grouping) -> DataFrame:
        values = tag_channels(df, "either", config).select(
            *ROW_KEY, "is_ref", "conc", "droplets"
        )
        return join_run_log(grouping.distinct(values), plates)

    sketches = [
        F.struct(
            *alias_columns(
                measure=F.lit(name),
                n_values=f"count({expr})",
                quantiles=f"percentile_approx({expr}, array(0.05, 0.5, 0.95), {SKETCH_ACCURACY})",
            )
        )
        for name, expr in _METRIC_EXPRS.items()
    ]
    percentile_cols = alias_columns(
        p05="quantiles[0]", p50="quantiles[1]", p95="quantiles[2]"
    )
    return (
        apply_per_plate(readings, deduplicate_and_join_run_log)
        .groupBy("instrument_id")
        .agg(F.array(*sketches).alias("measures"))
        .selectExpr("instrument_id", "inline(measures)")
        .where("n_values > 0")
        .select("instrument_id", "measure", "n_values", *percentile_cols)
    )
