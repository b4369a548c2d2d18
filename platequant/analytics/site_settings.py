"""Corrected analysis using the site settings in effect at each plate's run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platequant.config import DEFAULT_ASSAY, AssayConfig
from platequant.functions.ratios import finite
from platequant.operators.correction import correct_background
from platequant.operators.outliers import flag_outliers
from platequant.operators.pairing import pair_channels
from platequant.operators.pooling import pool_samples
from platequant.plans.grouping import Grouping
from platequant.plans.plates import apply_per_plate
from platequant.plans.sequences import latest_before, with_running_aggregates
from platequant.schemas import SAMPLE_KEY


def get_effective_settings(
    plates: DataFrame, instruments: DataFrame, settings: DataFrame
) -> DataFrame:
    """As-of join each plate with a known site to the setting in effect at run time, breaking ties by highest ID."""
    setting_struct = "struct(setting_id, is_factor, outlier_sds, min_droplets, control_name) AS setting"
    changes = settings.selectExpr(
        "site", "valid_from AS moment", "setting_id", setting_struct
    )
    runs = plates.join(instruments, "instrument_id").selectExpr(
        "site", "run_at AS moment", "plate_id"
    )
    # Setting rows have a null plate_id, so they sort before runs with the same timestamp.
    timeline = with_running_aggregates(
        changes.unionByName(runs, allowMissingColumns=True),
        ["site"],
        ["moment", "plate_id", "setting_id"],
        in_force=latest_before("setting"),
    )
    return timeline.where("plate_id IS NOT NULL").select("plate_id", "in_force.*")


def summarize_with_site_settings(
    readings: DataFrame,
    plates: DataFrame,
    instruments: DataFrame,
    settings: DataFrame,
    defaults: AssayConfig = DEFAULT_ASSAY,
) -> DataFrame:
    """Build the corrected summary with each plate's effective setting, falling back to ``defaults`` for missing values."""
    effective_settings = get_effective_settings(plates, instruments, settings)
    setting_columns = {
        "is_factor": F.coalesce(finite("is_factor"), F.lit(defaults.is_factor)),
        "outlier_sds": F.coalesce(finite("outlier_sds"), F.lit(defaults.outlier_sds)),
        "min_droplets": F.coalesce("min_droplets", F.lit(defaults.min_droplets)),
        "control_name": F.coalesce("control_name", F.lit(defaults.control_name)),
    }

    def summarize(df: DataFrame, grouping: Grouping) -> DataFrame:
        wells = (
            pair_channels(df, grouping, config=defaults)
            .join(effective_settings, "plate_id", "left")
            .withColumns(setting_columns)
        )
        samples = pool_samples(
            flag_outliers(wells, grouping, k=F.col("outlier_sds")),
            n_low="count_if(NOT is_outlier AND droplets < min_droplets)",
            **{
                name: f"any_value({name})"
                for name in ("setting_id", "is_factor", "control_name")
            },
        )
        corrected = correct_background(
            samples,
            grouping,
            control=F.col("control_name"),
            is_factor=F.col("is_factor"),
        )
        metric_columns = ("n_kept", "n_low", "corr_target", "ref_sum", "corr_pct_is")
        return corrected.select(*SAMPLE_KEY, "setting_id", *metric_columns, "status")

    return apply_per_plate(readings, summarize)
